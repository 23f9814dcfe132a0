-- uses: customer_personas, customer_payment_preference, customer_geo
WITH homes AS (
    SELECT r.customer_unique_id,
           first(customer_state ORDER BY order_purchase_timestamp DESC, order_id) AS home
    FROM recent_delivered_orders r
    LEFT JOIN customer_geo USING (customer_id)
    GROUP BY ALL
)
SELECT *,
       customers / sum(customers) OVER (PARTITION BY customer_state, preferred_payment_type)
           AS persona_share
FROM (
    SELECT coalesce(home, 'unknown') AS customer_state,
           coalesce(p.preferred_payment_type, 'unknown') AS preferred_payment_type,
           customer_persona,
           count(*) AS customers,
           sum(order_volume)::BIGINT AS order_count,
           coalesce(sum(total_price_unique_cust::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend
    FROM customer_personas
    LEFT JOIN homes USING (customer_unique_id)
    LEFT JOIN customer_payment_preference p USING (customer_unique_id)
    GROUP BY ALL
)
