"""Data quality checks for source data and staging tables."""
