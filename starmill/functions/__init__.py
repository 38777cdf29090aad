"""Column expressions: conversions, keys, amounts, times, calendar attributes and file names."""
