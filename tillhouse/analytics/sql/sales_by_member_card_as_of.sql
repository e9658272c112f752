WITH cards AS (
    SELECT customer_id, member_card, timezone('UTC', snapshot_at)::DATE AS snapshot_day FROM customer_states
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY customer_id, snapshot_day)
)
SELECT sales_month,
    CASE WHEN p.customer_id IS NULL THEN 'anonymous' WHEN c.customer_id IS NULL THEN 'unknown' ELSE 'known' END
        AS customer_match,
    member_card, count(*) AS line_count, count(DISTINCT p.customer_id) AS customers, sum(revenue) AS revenue
FROM purchases p
ASOF LEFT JOIN cards c ON p.customer_id = c.customer_id AND transaction_date >= snapshot_day
GROUP BY ALL
