"""Data quality checks for weather history and meter readings."""
