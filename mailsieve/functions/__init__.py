"""Column expressions and scalar arithmetic for encrypted columns."""
