SELECT 'kafka_' || topic AS _source, f['order_id'] AS order_id, f['transaction_date'] AS transaction_date,
    f['stock_date'] AS stock_date, f['product_id']::BIGINT AS product_id, f['customer_id']::BIGINT AS customer_id,
    f['store_id']::BIGINT AS store_id, f['quantity']::INTEGER AS quantity, f['unit_price']::DOUBLE AS unit_price,
    f['event_timestamp'] AS event_timestamp, f['event_id'] AS event_id, f['stock_level']::INTEGER AS stock_level,
    f['reorder_threshold']::INTEGER AS reorder_threshold, f['restock_flag']::BOOLEAN AS restock_flag
FROM (
    SELECT topic, map_from_entries(list((field, IF(is_wrong, NULL, text)))) AS f
    FROM message_fields
    GROUP BY topic, msg_partition, msg_offset
)
