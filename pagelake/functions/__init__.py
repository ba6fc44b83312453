"""Column expressions: JSON decoding, lake names, dates and URLs."""
