SELECT * FROM sale_lines WHERE quantity > 0 AND transaction_date IS NOT NULL
