"""The analyses themselves, one module per subject, each a DataFrame -> DataFrame function."""
