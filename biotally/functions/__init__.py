"""Column expressions: decoding, cleaning, labels and JSON field lookup."""
