"""Column expressions. Each takes and returns a Column, so it runs natively in Spark."""
