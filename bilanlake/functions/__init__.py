"""Column expressions for financial rules, register labels, timestamps and landing file names."""
