SELECT brands.product_brand, sales_month, channel, sum(quantity)::BIGINT AS units,
    sum(quantity * listed.product_retail_price) AS list_value, sum(revenue) AS paid, 1 - paid / list_value AS discount
FROM purchases p
ASOF JOIN product_days listed ON listed.product_id = p.product_id AND listed.snapshot_day <= p.transaction_date
JOIN latest_products brands ON brands.product_id = p.product_id
WHERE unit_price >= 0 AND listed.product_retail_price > 0
GROUP BY brands.product_brand, sales_month, channel
