-- uses: order_revenue_fact, recent_delivered_orders
SELECT table_name, rows_checked,
       rows_checked - rows_passed AS rows_violating,
       rows_violating = 0 AS published,
       if(published, rows_checked, 0) AS rows_written
FROM (
    SELECT 'payments_clean', count(*), count(order_id) FROM payments_clean
    UNION ALL
    SELECT 'payments_per_order', count(*), count(order_id) FILTER (WHERE total_payment_value >= 0)
    FROM payments_per_order
    UNION ALL
    SELECT 'order_item_revenue', count(*), count(order_id) FROM order_item_revenue
    UNION ALL
    SELECT 'order_revenue_fact', count(*), count(order_id) FROM order_revenue_fact
    UNION ALL
    SELECT 'recent_delivered_orders', count(*), count(order_purchase_timestamp)
    FROM recent_delivered_orders
    UNION ALL
    SELECT 'customer_volume_unfiltered', count(*), count(customer_unique_id)
    FROM (SELECT DISTINCT customer_unique_id FROM recent_delivered_orders)
) counts(table_name, rows_checked, rows_passed)
