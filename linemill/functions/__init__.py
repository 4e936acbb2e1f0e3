"""Column expressions for strings, numbers and timezone-naive timestamps."""
