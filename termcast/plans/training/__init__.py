"""Fitting, comparing, validating and promoting models."""
