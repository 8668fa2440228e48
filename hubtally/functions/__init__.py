"""Column expressions for parsing, cleaning and flagging; all of them run inside the JVM."""
