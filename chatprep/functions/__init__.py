"""Column expressions. Everything here is a built-in Spark expression, evaluated in the JVM."""
