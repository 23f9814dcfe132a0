-- uses: product_catalog
SELECT order_id,
       CASE WHEN regexp_full_match(order_item_id, ' *[+-]?\d+ *')
            THEN try_cast(order_item_id AS INT) END AS order_item_id,
       product_id, seller_id, price, freight_value,
       coalesce(product_category_en, 'unknown') AS product_category_en,
       price + freight_value AS item_total_revenue
FROM raw_order_items
LEFT JOIN product_catalog USING (product_id)
WHERE order_id IS NOT NULL AND price >= 0 AND freight_value >= 0
