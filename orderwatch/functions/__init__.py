"""Column expressions for the dates, cells and promise tokens of an export."""
