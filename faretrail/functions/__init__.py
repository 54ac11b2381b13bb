"""Column expressions for timestamps, strings, URLs and cookies. All of them run inside the JVM."""
