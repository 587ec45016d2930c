"""Column expressions for log parsing, UTC time, URLs, IP addresses and shared metrics."""
