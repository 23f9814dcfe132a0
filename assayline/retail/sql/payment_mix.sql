-- uses: payments_per_order
SELECT primary_payment_type,
       count(*) AS order_count,
       sum(total_payment_value::DECIMAL(18, 2))::DOUBLE AS total_value
FROM payments_per_order
GROUP BY primary_payment_type
