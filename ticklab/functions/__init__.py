"""Column expressions composed from Spark's built-in functions so they run in the JVM."""
