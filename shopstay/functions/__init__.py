"""Column-level helpers: dates, exact rounding, percentages."""
