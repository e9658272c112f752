SELECT * EXCLUDE (_source, raw),
    concat_ws(',', IF(order_id IS NULL, 'valid_order_id', NULL), IF(quantity > 0, NULL, 'valid_quantity'))
        AS failed_rules
FROM typed_orders
WHERE failed_rules <> ''
