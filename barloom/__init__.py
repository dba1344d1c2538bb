"""Market-data loading and technical analysis on Apache Spark."""

__version__ = "0.1.0"
