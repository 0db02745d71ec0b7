"""Column helpers built from Spark's native functions."""
