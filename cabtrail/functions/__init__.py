"""Column expressions: everything here builds a Spark ``Column`` and runs in the JVM."""
