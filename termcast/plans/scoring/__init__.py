"""Batch scoring with saved models."""
