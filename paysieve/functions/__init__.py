"""Column expressions for timestamps, amounts, JSON, place names and store constraints."""
