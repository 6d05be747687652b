"""Column expressions for timestamps, monetary amounts, text and raw CSV or JSON lines."""
