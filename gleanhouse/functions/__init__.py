"""Column expressions for text, numbers, times and URLs, using only built-in Spark functions."""
