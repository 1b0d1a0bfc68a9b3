"""Column expressions: date handling, casts, condition indicators, shares, message decoding."""
