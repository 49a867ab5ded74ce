"""Growth metrics and company enrichment for a flexible-workspace business, built on PySpark."""

__version__ = "0.1.0"
