"""Spark pipelines for term-level enrolment data, data quality checks and forecasting."""

__version__ = "0.1.0"
