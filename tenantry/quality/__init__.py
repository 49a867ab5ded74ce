"""Data quality checks on input tables: audits, reconciliations and schema drift detection."""
