-- uses: recent_delivered_orders, payments_clean
SELECT customer_unique_id,
       first(payment_type ORDER BY paid DESC, last_used DESC, payment_type)
           AS preferred_payment_type,
       max(paid)::DOUBLE AS preferred_value,
       sum(paid)::DOUBLE AS total_paid,
       count(*) AS payment_types
FROM (
    SELECT customer_unique_id, payment_type,
           sum(payment_value::DECIMAL(18, 2)) AS paid,
           max(order_purchase_timestamp) AS last_used
    FROM payments_clean
    JOIN recent_delivered_orders USING (order_id)
    WHERE payment_type IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY customer_unique_id
