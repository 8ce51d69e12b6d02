"""Product catalog ingestion on Spark: CSV files to a message topic to a keyed document table."""

__version__ = "0.1.0"
