"""Data quality checks and repairs for the stored table and incoming data."""
