"""Reading the raw tables, the catalogue CSV, and publishing result tables."""
