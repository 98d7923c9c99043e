"""Datasets for charts and dashboard pages."""
