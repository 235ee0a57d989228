"""Column expressions: calendar arithmetic, exact rounding and JSON payloads."""
