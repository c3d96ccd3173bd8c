"""Column expressions and per-row payload helpers."""
