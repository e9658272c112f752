SELECT * EXCLUDE (_source_file, _ingested_at) FROM stores
