-- uses: recent_delivered_orders
SELECT *,
       spend_percentile * 100 AS spend_percentile_100,
       CASE WHEN spend_percentile < 0.40 THEN 'Low'
            WHEN spend_percentile < 0.85 THEN 'Medium'
            ELSE 'High'
       END AS value_segment
FROM (
    SELECT customer_unique_id,
           sum(total_price::DECIMAL(18, 2))::DOUBLE AS total_price_unique_cust,
           percent_rank() OVER (ORDER BY total_price_unique_cust NULLS FIRST) AS spend_percentile
    FROM recent_delivered_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
