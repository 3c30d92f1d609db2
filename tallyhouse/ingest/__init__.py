"""Parse and validate source data and load it into the raw table."""
