"""Column expressions: HEALPix geometry, derived-variable formulas, names and units."""
