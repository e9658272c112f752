SELECT * EXCLUDE (_source_file, _ingested_at, raw) FROM typed_transactions
