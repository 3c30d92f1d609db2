"""Data models built from the raw table: staged and enriched line items, daily sales and customers."""
