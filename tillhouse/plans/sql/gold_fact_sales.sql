SELECT * EXCLUDE (last_ingested_at) FROM sales_fact
