"""Data quality and ingestion checks."""
