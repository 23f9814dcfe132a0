-- uses: order_seller_rollup, delivery_order_fact
SELECT order_id, customer_id, seller_id, order_status,
       order_purchase_ts, order_purchase_date, order_purchase_month, order_approved_ts,
       order_delivered_carrier_ts, order_delivered_customer_ts, order_estimated_delivery_ts,
       is_delivered, has_actual_delivery_ts, has_estimated_delivery_ts,
       delivery_delta_days, purchase_to_delivery_days, carrier_to_customer_days,
       estimated_lead_time_days, is_late, delivery_status_bucket,
       customer_zip_code_prefix, customer_city_std, customer_state, customer_lat, customer_lng,
       seller_zip_code_prefix, seller_city_std, seller_state, seller_lat, seller_lng,
       item_count, distinct_product_count, order_seller_item_value, order_seller_freight_value,
       max_shipping_limit_ts
FROM order_seller_rollup
JOIN delivery_order_fact USING (order_id)
