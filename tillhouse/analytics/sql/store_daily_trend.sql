WITH days AS (
    SELECT value AS calendar_date, max(fiscal_period) AS fiscal_period
    FROM calendar_days c
    JOIN date_texts ON text = c.calendar_date
    GROUP BY value
), series AS (
    SELECT s.store_id, calendar_date, fiscal_period, coalesce(sum(revenue), 0) AS revenue
    FROM latest_stores s
    CROSS JOIN days
    LEFT JOIN purchases p ON p.store_id = s.store_id AND transaction_date = calendar_date
    GROUP BY ALL
)
SELECT s.*,
    sum(s.revenue) OVER (PARTITION BY s.store_id ORDER BY s.calendar_date RANGE INTERVAL 6 DAYS PRECEDING)
        AS revenue_7d,
    sum(s.revenue) OVER (PARTITION BY s.store_id, s.fiscal_period ORDER BY s.calendar_date) AS period_to_date,
    earlier.revenue AS revenue_week_before
FROM series s
LEFT JOIN series earlier ON earlier.store_id = s.store_id AND earlier.calendar_date = s.calendar_date - 7
