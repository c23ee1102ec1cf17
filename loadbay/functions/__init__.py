"""Column expressions for raw text and whole rows. All use built-in Spark functions and run in the JVM."""
