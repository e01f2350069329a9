"""Column expressions for arithmetic, dates, display formatting, CSV parsing and name normalisation."""
