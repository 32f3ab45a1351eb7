"""Column expressions: JSON, payload fields, UTC time and exact arithmetic."""
