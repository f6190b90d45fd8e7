"""Column expressions for timestamps, numbers, JSON values and labels."""
