"""Column-expression helpers: rounding, timestamp parsing, schemas."""
