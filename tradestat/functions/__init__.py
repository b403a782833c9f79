"""Column expressions: number parsing, value rendering and name folding."""
