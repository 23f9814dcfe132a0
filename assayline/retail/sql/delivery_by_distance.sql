-- uses: delivery_order_seller_fact
WITH routes AS (
    SELECT *,
           sin(radians(customer_lat - seller_lat) / 2) ^ 2
               + cos(radians(seller_lat)) * cos(radians(customer_lat))
               * sin(radians(customer_lng - seller_lng) / 2) ^ 2 AS haversine,
           round(2 * 6371 * asin(sqrt(least(greatest(haversine, 0), 1))), 3) AS km
    FROM delivery_order_seller_fact
    WHERE delivery_delta_days IS NOT NULL
)
SELECT least(floor(km / 250) * 250, 2000)::INT AS band_start_km,
       count(*) AS shipments,
       avg(km) AS avg_distance_km,
       avg(purchase_to_delivery_days) AS avg_purchase_to_delivery_days,
       avg(order_seller_freight_value) AS avg_freight_value,
       avg(is_late) AS late_delivery_rate
FROM routes
WHERE haversine IS NOT NULL
GROUP BY ALL
