"""Per-sensor time series jobs."""
