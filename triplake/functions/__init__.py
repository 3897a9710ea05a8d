"""Column expressions: calendar parts, cleaning rules and the surrogate trip key."""
