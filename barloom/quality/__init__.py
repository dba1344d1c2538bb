"""Data quality checks and repairs for landed feeds and stored bars."""
