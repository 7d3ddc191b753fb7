"""Column functions built from Spark's built-in expressions (they stay in generated code)."""
