"""Column expressions for timestamps, log levels, payloads and message text. All of them run in the JVM."""
