"""Training, saving, loading and registration for the four regression model types."""
