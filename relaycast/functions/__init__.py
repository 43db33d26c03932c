"""Column expressions (built-in Spark functions only) shared by the operators."""
