-- uses: delivery_order_fact
SELECT *, dense_rank() OVER (ORDER BY avg_delivery_delta_days DESC)::INT AS hotspot_rank
FROM (
    SELECT customer_state,
           count(*) AS total_delivered_orders,
           sum(delivery_delta_days) / count(*) AS avg_delivery_delta_days,
           quantile_disc(delivery_delta_days, 0.5) AS median_delivery_delta_days,
           avg(is_late) AS late_delivery_rate,
           avg((delivery_delta_days > 7)::INT) AS severe_delay_rate
    FROM delivery_order_fact
    WHERE delivery_delta_days IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
)
