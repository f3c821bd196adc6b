"""Column expressions: all JVM-side built-ins, no Python UDFs."""
