"""Feature engineering jobs: model targets, splits, encodings and derived planning metrics."""
