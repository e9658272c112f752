WITH rules (dataset, rule_name) AS (VALUES
    ('transactions', 'valid_quantity'), ('orders', 'valid_order_id'), ('orders', 'valid_quantity'),
    ('inventory', 'valid_stock'), ('customers', 'valid_email')
)
SELECT r.dataset, r.rule_name, count(*) FILTER (WHERE holds) AS passed, count(o.dataset) - passed AS failed
FROM rules r
LEFT JOIN rule_outcomes o ON r.dataset = o.dataset AND r.rule_name = o.rule_name
GROUP BY r.dataset, r.rule_name
