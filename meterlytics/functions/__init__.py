"""Column expressions: time, values, ids and geometry."""
