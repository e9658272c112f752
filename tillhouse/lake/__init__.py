"""Named Parquet tables in shared storage, scratch space and the audit trail."""
