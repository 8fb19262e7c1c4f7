"""Column expressions for name keys, credit parsing and label classification."""
