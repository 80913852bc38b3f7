"""Column expressions used by the plans; all run inside the JVM."""
