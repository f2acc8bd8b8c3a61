"""Column expressions. Each takes and returns Spark columns and runs on the JVM."""
