"""DataFrame operators, one module per area; each takes DataFrames and returns a lazy DataFrame."""
