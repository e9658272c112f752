SELECT 'transactions' AS dataset, 'valid_quantity' AS rule_name, quantity > 0 AS holds, _ingested_at
FROM typed_transactions
UNION ALL SELECT 'orders', 'valid_order_id', order_id IS NOT NULL, _ingested_at FROM order_events
UNION ALL SELECT 'orders', 'valid_quantity', quantity > 0, _ingested_at FROM order_events
UNION ALL SELECT 'inventory', 'valid_stock', stock_level >= 0, _ingested_at FROM inventory_events
UNION ALL SELECT 'customers', 'valid_email', contains(email, '@'), NULL FROM customer_contacts
