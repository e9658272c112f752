WITH members AS (
    SELECT *, min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM purchases
    WHERE customer_id IS NOT NULL AND year(transaction_date) = 2025
)
SELECT cohort_month, datediff('month', cohort_month, sales_month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(revenue), 0) AS revenue
FROM members
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
