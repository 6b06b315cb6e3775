"""Column expressions: day arithmetic, fees, text normalisation and title matching."""
