"""Column expressions shared by operators. All stay JVM-side (no Python UDFs)."""
