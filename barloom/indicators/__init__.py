"""Technical indicators over daily and hourly bars, as DataFrames, views and a stored table."""
