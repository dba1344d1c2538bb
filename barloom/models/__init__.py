"""Models trained on data from the store. All forecasts are evaluated out of sample."""
