-- uses: delivery_order_fact
SELECT *,
       dense_rank() OVER (
           PARTITION BY order_purchase_month ORDER BY avg_delivery_delta_days DESC
       )::INT AS state_delay_rank_in_month
FROM (
    SELECT order_purchase_month, customer_state,
           count(*) AS total_delivered_orders,
           sum(delivery_delta_days) / count(*) AS avg_delivery_delta_days,
           quantile_disc(delivery_delta_days, 0.5) AS median_delivery_delta_days,
           avg(purchase_to_delivery_days) AS avg_purchase_to_delivery_days,
           avg(carrier_to_customer_days) AS avg_carrier_to_customer_days,
           avg(estimated_lead_time_days) AS avg_estimated_lead_time_days,
           avg(is_late) AS late_delivery_rate,
           avg(1 - is_late) AS on_time_or_early_rate,
           avg((delivery_delta_days < 0)::INT) AS early_delivery_rate,
           avg((delivery_delta_days > 7)::INT) AS severe_delay_rate
    FROM delivery_order_fact
    WHERE delivery_delta_days IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
)
