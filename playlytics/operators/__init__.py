"""DataFrame operators: each takes event DataFrames and returns a DataFrame plan."""
