SELECT * FROM customer_versions WHERE __end_at IS NULL
