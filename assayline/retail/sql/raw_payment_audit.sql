SELECT count(*) AS payment_rows,
       count(*) FILTER (WHERE payment_value < 0) AS negative_payments,
       count(*) - count(payment_value) AS null_payments,
       count(*) - count(o.order_id) AS ghost_payment_rows,
       min(payment_value) AS min_value,
       max(payment_value) AS max_value
FROM raw_order_payments p
LEFT JOIN raw_orders o ON o.order_id = p.order_id
WHERE p.order_id IS NOT NULL
