"""Column expressions for log records, using only built-in Spark functions (no Python UDFs)."""
