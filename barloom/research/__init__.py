"""Research on the stored bars: rollups, market statistics, risk, backtests and similarity."""
