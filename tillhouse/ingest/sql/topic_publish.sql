-- Merging into an empty object leaves out the null fields. JSON has no NaN, so that is written as text.
SELECT 'orders' AS topic, order_id AS msg_key,
    replace(json_merge_patch('{}', to_json(event))::VARCHAR, '"unit_price":NaN', '"unit_price":"NaN"') AS msg_value
FROM (SELECT * EXCLUDE (_ingested_at, _source) FROM order_events) event
UNION ALL
SELECT 'inventory', product_id::VARCHAR, json_merge_patch('{}', to_json(event))::VARCHAR
FROM (SELECT * EXCLUDE (_ingested_at, _source) FROM inventory_events) event
