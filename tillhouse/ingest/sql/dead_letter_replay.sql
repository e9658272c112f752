WITH mended AS (
    SELECT *, CASE
        WHEN NOT is_wrong THEN text
        WHEN field = 'restock_flag' THEN
            CASE WHEN text IN ('true', 'yes') THEN 'true' WHEN text IN ('false', 'no') THEN 'false' END
        WHEN field = 'unit_price' THEN nullif(regexp_extract(text, '^ *[+-]?\d+(\.\d+)? *$'), '')
        WHEN field = 'store_id' THEN TRY_CAST(regexp_extract(text, '^(?:S-)?( *[+-]?\d+ *)$', 1) AS BIGINT)::VARCHAR
        WHEN field LIKE '%_id' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS BIGINT)::VARCHAR
        ELSE TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS INTEGER)::VARCHAR
    END AS value
    FROM message_fields
), per_message AS (
    SELECT topic, msg_partition, msg_offset, map_from_entries(list((field, value))) AS f, CASE
        WHEN NOT bool_or(is_wrong OR object IS NULL) THEN 'clean'
        WHEN NOT bool_or(is_wrong AND value IS NOT NULL) THEN 'unrepaired'
        WHEN bool_or(is_wrong AND value IS NULL) THEN 'partial'
        ELSE 'repaired'
    END AS replay_status
    FROM mended
    GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, msg_offset, f['order_id'] AS order_id, f['transaction_date'] AS transaction_date,
    f['stock_date'] AS stock_date, f['product_id']::BIGINT AS product_id, f['customer_id']::BIGINT AS customer_id,
    f['store_id']::BIGINT AS store_id, f['quantity']::INTEGER AS quantity, f['unit_price']::DOUBLE AS unit_price,
    f['event_timestamp'] AS event_timestamp, f['event_id'] AS event_id, f['stock_level']::INTEGER AS stock_level,
    f['reorder_threshold']::INTEGER AS reorder_threshold, f['restock_flag']::BOOLEAN AS restock_flag, replay_status
FROM per_message
