-- uses: order_item_revenue, order_revenue_fact
SELECT l.*,
       f.* EXCLUDE (order_id, n_items, gross_revenue, freight_total, revenue_total) REPLACE (
           (item_total_revenue::DECIMAL(18, 2)
               - coalesce(total_payment_value, 0)::DECIMAL(18, 2))::DOUBLE
           AS payment_reconciliation_delta
       )
FROM order_item_revenue l
JOIN order_revenue_fact f ON f.order_id = l.order_id
