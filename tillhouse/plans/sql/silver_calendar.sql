SELECT * EXCLUDE (_source_file, _ingested_at) FROM calendar_days
