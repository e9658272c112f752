SELECT channel, transaction_date, customer_id, store_id, product_id, quantity, unit_price FROM sale_lines
