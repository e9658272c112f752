SELECT 'transactions' AS dataset, transaction_id AS row_ref, customer_id, quantity, NULL::VARCHAR AS email
FROM typed_transactions
WHERE quantity > 0
UNION ALL
SELECT 'customers', _id, customer_id, NULL, email FROM customer_contacts WHERE contains(email, '@')
