"""Text, vector and conversation operators for preparing language-model training data."""
