"""A retail lakehouse on PySpark: ingestion, silver and gold tables, streams, quality checks and analytics."""

__version__ = "0.1.0"
