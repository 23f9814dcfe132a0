-- uses: recent_delivered_orders
SELECT customer_unique_id,
       count(*) AS order_volume,
       CASE WHEN count(*) = 1 THEN 'Low' WHEN count(*) <= 6 THEN 'Medium' ELSE 'High' END
           AS volume_segment
FROM recent_delivered_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
