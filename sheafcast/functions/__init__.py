"""Column expressions. Everything here uses built-in Spark functions and runs in the JVM."""
