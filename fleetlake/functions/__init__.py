"""Column expressions for strings, timestamps, JSON and object keys. All run inside the JVM."""
