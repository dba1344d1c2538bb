"""The securities catalog: current and historical listings built from listing files."""
