"""Column expressions: rounding, case folding, parsing and the cell comparison rules."""
