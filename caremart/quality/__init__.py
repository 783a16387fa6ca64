"""Data quality checks for constraint violations, inconsistencies, late data and dropped rows."""
