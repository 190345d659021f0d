"""Column expressions shared by the analyses (sizes, ages, rounding, statistics)."""
