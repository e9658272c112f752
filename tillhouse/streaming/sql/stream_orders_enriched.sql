SELECT order_id, event_timestamp, store_id, product_id, customer_id, quantity, quantity * unit_price AS revenue,
    product_brand, store_region, member_card
FROM typed_orders
LEFT JOIN latest_products USING (product_id)
LEFT JOIN latest_stores USING (store_id)
LEFT JOIN (SELECT * FROM customer_versions WHERE __end_at IS NULL) USING (customer_id)
