"""Data quality: warehouse constraints, table validation and raw source audits."""
