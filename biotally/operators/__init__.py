"""DataFrame-to-DataFrame building blocks; each works on batch and, where it
is stateless, on streaming DataFrames."""
