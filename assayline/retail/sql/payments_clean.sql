SELECT * REPLACE (lower(trim(payment_type, ' ')) AS payment_type)
FROM raw_order_payments
WHERE order_id IS NOT NULL AND payment_value >= 0
