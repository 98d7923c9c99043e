"""Ingestion and export jobs for the terms table."""
