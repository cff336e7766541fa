"""Data quality checks for missing, duplicate and implausible data."""
