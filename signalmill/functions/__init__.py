"""Column expressions for text, time, hashing and geometry. All of them run in the JVM."""
