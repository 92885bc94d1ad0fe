"""Data quality checks for source data and merge results."""
