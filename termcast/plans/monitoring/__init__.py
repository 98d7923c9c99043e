"""Model performance monitoring based on registries, logged runs and issued forecasts."""
