"""Column expressions: lenient parsing, CSV splitting and per-trip features."""
