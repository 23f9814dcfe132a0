-- uses: delivery_order_seller_fact
SELECT *,
       dense_rank() OVER (PARTITION BY seller_state ORDER BY late_delivery_rate DESC)::INT
           AS late_rank_in_state
FROM (
    SELECT seller_id, seller_state,
           count(*) AS delivered_orders,
           avg(delivery_delta_days) AS avg_delivery_delta_days,
           sum(is_late) / count(*) AS late_delivery_rate,
           avg((delivery_delta_days > 7)::INT) AS severe_delay_rate,
           avg((order_delivered_carrier_ts > max_shipping_limit_ts)::INT) AS missed_handover_rate
    FROM delivery_order_seller_fact
    WHERE delivery_delta_days IS NOT NULL
    GROUP BY ALL
)
