-- uses: seller_geo
SELECT *
FROM (
    SELECT order_id, seller_id,
           count(*) AS item_count,
           count(DISTINCT product_id) AS distinct_product_count,
           sum(price::DECIMAL(18, 2))::DOUBLE AS order_seller_item_value,
           sum(freight_value::DECIMAL(18, 2))::DOUBLE AS order_seller_freight_value,
           max(shipping_limit_date) AS max_shipping_limit_ts
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN seller_geo USING (seller_id)
