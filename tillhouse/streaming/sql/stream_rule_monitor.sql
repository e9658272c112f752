SELECT dataset, rule_name, timezone('UTC', _ingested_at)::DATE AS load_date, count(*) FILTER (WHERE holds) AS passed,
    count(*) - passed AS failed, 20 * failed > count(*) AS is_alert
FROM rule_outcomes
WHERE dataset <> 'customers'
GROUP BY dataset, rule_name, load_date
