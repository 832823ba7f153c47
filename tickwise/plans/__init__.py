"""Jobs over a data folder and the layer refresh, composed from the operators."""
