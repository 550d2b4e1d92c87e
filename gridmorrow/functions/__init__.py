"""Column expressions for local time, string parsing, JSON access and error metrics."""
