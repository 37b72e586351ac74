"""Column expressions for parsing and cleaning raw values, using only built-in Spark functions."""
