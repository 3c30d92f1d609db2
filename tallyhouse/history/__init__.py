"""Audits, repairs and point-in-time lookups for the SCD Type 2 customer history."""
