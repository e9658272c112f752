SELECT * EXCLUDE (_source, _ingested_at, raw) FROM typed_orders
