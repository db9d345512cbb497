"""Column expressions shared by the operators (all JVM-side built-ins)."""
