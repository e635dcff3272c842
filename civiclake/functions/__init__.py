"""Column expressions for text, dates, CSV, JSON and vectors. All of them run in the JVM."""
