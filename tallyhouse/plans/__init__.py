"""End-to-end jobs that orchestrate ingestion, models and data quality checks."""
