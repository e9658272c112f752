SELECT * EXCLUDE (_source, _ingested_at) FROM typed_inventory
