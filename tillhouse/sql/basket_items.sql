SELECT DISTINCT transaction_id, product_id FROM typed_transactions
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
