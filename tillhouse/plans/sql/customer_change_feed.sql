WITH snapshots AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n FROM customer_snapshots GROUP BY snapshot_at
), numbered AS (
    SELECT customer_id, n, to_json(document) AS document FROM customer_states JOIN snapshots USING (snapshot_at)
)
SELECT customer_id, snapshot_at,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN document IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN array_to_string(list_sort(list_filter(
        json_keys(document), lambda field: json_extract(document, field) IS DISTINCT FROM json_extract(earlier, field)
    )), ',') END AS changed_fields
FROM numbered
FULL JOIN (SELECT customer_id, n + 1 AS n, document AS earlier FROM numbered) USING (customer_id, n)
JOIN snapshots USING (n)
WHERE document IS DISTINCT FROM earlier
