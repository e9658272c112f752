SELECT topic, msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value' WHEN object IS NULL THEN 'not_object' ELSE 'wrong_type' END AS reason,
    string_agg(field, ',' ORDER BY field) FILTER (WHERE is_wrong) AS bad_fields, payload
FROM message_fields
WHERE object IS NULL OR is_wrong
GROUP BY ALL
