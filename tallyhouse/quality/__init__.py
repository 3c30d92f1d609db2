"""Data quality checks for stored tables."""
