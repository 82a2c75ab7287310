"""Column expressions for parsing and cleaning strings. All run in the JVM and none raise on malformed input."""
