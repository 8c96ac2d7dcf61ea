"""Column expressions. All are native Spark SQL and support whole-stage code generation."""
