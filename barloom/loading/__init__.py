"""Load vendor bars into the store: backfills, nightly incremental loads and the load log."""
