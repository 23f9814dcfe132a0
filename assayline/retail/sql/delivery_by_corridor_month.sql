-- uses: delivery_order_seller_fact
SELECT *,
       dense_rank() OVER (
           PARTITION BY order_purchase_month ORDER BY avg_delivery_delta_days DESC
       )::INT AS corridor_delay_rank_in_month
FROM (
    SELECT order_purchase_month, seller_state, customer_state,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT seller_id) AS active_sellers,
           sum(delivery_delta_days) / count(*) AS avg_delivery_delta_days,
           quantile_disc(delivery_delta_days, 0.5) AS median_delivery_delta_days,
           avg(purchase_to_delivery_days) AS avg_purchase_to_delivery_days,
           avg(order_seller_freight_value) AS avg_freight_value,
           avg(is_late) AS late_delivery_rate,
           avg((delivery_delta_days > 7)::INT) AS severe_delay_rate
    FROM delivery_order_seller_fact
    WHERE delivery_delta_days IS NOT NULL
      AND seller_state IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
)
