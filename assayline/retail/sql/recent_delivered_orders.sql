-- uses: order_totals
WITH delivered AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           max(order_purchase_timestamp) OVER () AS anchor_date
    FROM raw_orders
    WHERE order_id IS NOT NULL AND lower(order_status) = 'delivered'
)
SELECT delivered.*, total_price, customer_unique_id
FROM delivered
LEFT JOIN order_totals USING (order_id)
LEFT JOIN (SELECT * FROM raw_customers WHERE customer_zip_code_prefix > 0) USING (customer_id)
WHERE timezone('UTC', order_purchase_timestamp)
      >= timezone('UTC', anchor_date)::DATE - INTERVAL 12 MONTH
