-- uses: customer_order_volume
SELECT tier AS volume_segment,
       count(DISTINCT customer_unique_id) AS customers,
       count(*) AS order_count,
       sum(total_price::DECIMAL(18, 2))::DOUBLE AS total_spend,
       min(order_purchase_timestamp) AS first_purchase_ts,
       max(order_purchase_timestamp) AS last_purchase_ts
FROM (
    SELECT *, unnest([volume_segment, 'All']) AS tier
    FROM recent_delivered_orders
    JOIN customer_order_volume USING (customer_unique_id)
)
GROUP BY tier
