"""Reports over stored log records. Each report takes DataFrames and returns a DataFrame."""
