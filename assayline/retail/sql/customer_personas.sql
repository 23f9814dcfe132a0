-- uses: customer_spend_percentile, customer_order_volume
SELECT *,
       CASE WHEN value_segment = 'High' THEN 'VIP'
            WHEN volume_segment = 'High' OR (volume_segment, value_segment) = ('Medium', 'Medium')
                THEN 'Core Customer'
            ELSE 'Casual Buyer'
       END AS customer_persona
FROM customer_spend_percentile
JOIN customer_order_volume USING (customer_unique_id)
