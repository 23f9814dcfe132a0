-- uses: customer_geo
WITH orders AS (
    SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status),
           timezone('UTC', order_purchase_timestamp)::DATE AS bought,
           timezone('UTC', order_delivered_carrier_date)::DATE AS handed_over,
           timezone('UTC', order_delivered_customer_date)::DATE AS received,
           timezone('UTC', order_estimated_delivery_date)::DATE AS promised
    FROM raw_orders
    WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS order_purchase_ts,
       order_approved_at AS order_approved_ts,
       order_delivered_carrier_date AS order_delivered_carrier_ts,
       order_delivered_customer_date AS order_delivered_customer_ts,
       order_estimated_delivery_date AS order_estimated_delivery_ts,
       customer_unique_id, customer_zip_code_prefix, customer_city_std, customer_state,
       customer_lat, customer_lng,
       if(order_status = 'delivered', 1, 0) AS is_delivered,
       (received IS NOT NULL)::INT AS has_actual_delivery_ts,
       (promised IS NOT NULL)::INT AS has_estimated_delivery_ts,
       CASE WHEN order_status = 'delivered' THEN received - promised END::INT
           AS delivery_delta_days,
       (received - bought)::INT AS purchase_to_delivery_days,
       (received - handed_over)::INT AS carrier_to_customer_days,
       (promised - bought)::INT AS estimated_lead_time_days,
       (delivery_delta_days > 0)::INT AS is_late,
       CASE WHEN order_status <> 'delivered' THEN 'not_delivered'
            WHEN received IS NULL THEN 'delivery_timestamp_missing'
            WHEN promised IS NULL THEN 'estimated_timestamp_missing'
            WHEN delivery_delta_days < 0 THEN 'early'
            WHEN delivery_delta_days = 0 THEN 'on_time'
            WHEN delivery_delta_days BETWEEN 1 AND 3 THEN 'late_1_3_days'
            WHEN delivery_delta_days BETWEEN 4 AND 7 THEN 'late_4_7_days'
            WHEN delivery_delta_days >= 8 THEN 'late_8_plus_days'
       END AS delivery_status_bucket,
       bought AS order_purchase_date,
       timezone('UTC', date_trunc('month', bought)::TIMESTAMP) AS order_purchase_month
FROM orders
LEFT JOIN customer_geo USING (customer_id)
