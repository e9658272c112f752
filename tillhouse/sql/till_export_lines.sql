SELECT file_name, unnest(from_json(file_text, '[{
    "transaction_id": "VARCHAR", "store_id": "BIGINT", "product_id": "BIGINT", "customer_id": "BIGINT",
    "quantity": "BIGINT", "price": "DOUBLE", "transaction_date": "VARCHAR"
}]'), recursive := true)
FROM landing_files
WHERE entity = 'till_exports' AND file_name ILIKE '%.json' AND json_valid(file_text)
