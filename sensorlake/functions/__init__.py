"""Column expressions. Each takes and returns Spark columns and supports both batch and streaming DataFrames."""
