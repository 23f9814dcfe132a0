-- uses: customer_id_counts, order_totals
SELECT customer_unique_id, customer_id, order_id, order_status, order_purchase_timestamp,
       (SELECT count(*) FROM raw_order_items i WHERE i.order_id = o.order_id) AS n_items,
       total_price,
       (SELECT count(*) FROM raw_order_payments p WHERE p.order_id = o.order_id) AS n_payments,
       (SELECT sum(payment_value::DECIMAL(18, 2))::DOUBLE
        FROM raw_order_payments p WHERE p.order_id = o.order_id) AS net_paid
FROM raw_orders o
JOIN raw_customers USING (customer_id)
LEFT JOIN order_totals USING (order_id)
WHERE order_id IS NOT NULL
  AND customer_zip_code_prefix > 0
  AND customer_unique_id = (
      SELECT first(c.customer_unique_id ORDER BY customer_ids DESC, c.customer_unique_id)
      FROM customer_id_counts c
      WHERE c.customer_unique_id IS NOT NULL
  )
