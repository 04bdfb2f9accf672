"""Column builders for text rules (Unicode strip, title case, fixed decimals, digit folding)."""
