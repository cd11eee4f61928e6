"""DataFrame transformations. Streaming DataFrames are supported where documented."""
