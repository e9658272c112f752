-- One row per message and declared field of its topic.
WITH declared (topic, kind, names) AS (VALUES
    ('orders', 'text', ['order_id', 'transaction_date', 'stock_date', 'event_timestamp']),
    ('orders', 'id', ['product_id', 'customer_id', 'store_id']),
    ('orders', 'count', ['quantity']),
    ('orders', 'number', ['unit_price']),
    ('inventory', 'text', ['event_id', 'event_timestamp']),
    ('inventory', 'id', ['store_id', 'product_id']),
    ('inventory', 'count', ['stock_level', 'reorder_threshold']),
    ('inventory', 'flag', ['restock_flag'])
), fields AS (
    SELECT *, try(decode(msg_value)) AS payload, unnest(names) AS field FROM topic_messages JOIN declared USING (topic)
), objects AS (
    SELECT *, IF(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object FROM fields
)
SELECT topic, msg_partition, msg_offset, msg_value, payload, object, field, json_extract_string(object, field) AS text,
    text IS NOT NULL AND NOT CASE kind
        WHEN 'text' THEN true
        WHEN 'id' THEN json_type(object, field) LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'count' THEN json_type(object, field) LIKE '%BIGINT' AND TRY_CAST(text AS INTEGER) IS NOT NULL
        WHEN 'number' THEN json_type(object, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'flag' THEN json_type(object, field) = 'BOOLEAN'
    END AS is_wrong
FROM objects
