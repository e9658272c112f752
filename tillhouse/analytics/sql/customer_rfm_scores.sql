WITH measures AS (
    SELECT customer_id, (DATE '2025-12-31' - max(transaction_date))::INTEGER AS recency_days,
        count(DISTINCT transaction_date) AS frequency, round(coalesce(sum(revenue), 0), 4) AS monetary
    FROM purchases
    WHERE customer_id IS NOT NULL AND year(transaction_date) = 2025
    GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures
