"""Data sources and storage: schemas, input directories and the Parquet store."""
