SELECT relation, orphan_id, count(*) AS row_count
FROM (
    SELECT 'payment_order', order_id FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'item_order', order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'review_order', order_id FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', order_id FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL
    SELECT 'order_customer', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'item_product', product_id FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'item_seller', seller_id FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
) dangling(relation, orphan_id)
WHERE orphan_id IS NOT NULL
GROUP BY ALL
