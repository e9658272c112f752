-- The outer joins give an empty table one row of nulls, which names its columns but is not counted.
WITH documents AS (
    SELECT table_name, to_json(t) AS document
    FROM (SELECT * FROM (SELECT 'pos_transactions' AS table_name) LEFT JOIN pos_transactions ON true) t
    UNION ALL SELECT table_name, to_json(t)
    FROM (SELECT * FROM (SELECT 'inventory_events' AS table_name) LEFT JOIN inventory_events ON true) t
    UNION ALL SELECT table_name, to_json(t)
    FROM (SELECT * FROM (SELECT 'store_returns' AS table_name) LEFT JOIN store_returns ON true) t
    UNION ALL SELECT table_name, to_json(t)
    FROM (
        SELECT * REPLACE (IF(unit_price = 0, 0, unit_price) AS unit_price)
        FROM (SELECT 'order_events' AS table_name) LEFT JOIN order_events ON true
    ) t
), cells AS (
    SELECT table_name, column_name, document ->> column_name AS cell, count(document ->> '_ingested_at') AS n
    FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
    WHERE column_name NOT IN ('table_name', '_source', '_source_file', '_ingested_at')
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN cell IS NULL THEN true
        WHEN column_name LIKE '%date' THEN cell IN (SELECT text FROM date_texts)
        WHEN column_name = 'event_timestamp' THEN cell IN (SELECT text FROM time_texts)
        WHEN column_name = 'quantity' THEN regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS INT) IS NOT NULL
        WHEN column_name = 'product_price' THEN regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *')
        ELSE true
    END AS readable
    FROM cells
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(IF(cell IS NULL, n, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count, max(IF(cell IS NULL, 0, n)) AS top_value_count,
    sum(IF(readable, 0, n))::BIGINT AS unreadable_count
FROM judged
GROUP BY ALL
