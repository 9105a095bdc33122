"""DataFrame-to-DataFrame transformations. Operators never choose their own input or output paths."""
