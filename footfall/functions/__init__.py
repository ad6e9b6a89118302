"""Column expressions for IP addresses, timestamps, log lines and locations. All run in the JVM."""
