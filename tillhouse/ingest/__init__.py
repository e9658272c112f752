"""Audited jobs that ingest landed files, document collections and topics into bronze."""
