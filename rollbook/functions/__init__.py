"""Column expressions for casts, keys, text, JSON, CSV and date arithmetic."""
