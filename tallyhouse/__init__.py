"""Tallyhouse: a Spark data warehouse that builds validated sales marts from CSV order files."""

__version__ = "0.1.0"
