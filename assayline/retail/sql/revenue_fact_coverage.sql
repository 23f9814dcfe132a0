-- uses: order_item_revenue, order_revenue_fact
SELECT count(*) AS order_count,
       count(*) FILTER (WHERE is_revenue_recognised = 1) AS recognised_orders,
       count(*) - count(customer_state) AS orders_without_state,
       sum(f.revenue_total) AS revenue_total,
       sum(total_payment_value) AS payments_total,
       avg(abs(payment_reconciliation_delta)) AS avg_abs_recon_delta,
       100 * count(*) FILTER (
           WHERE abs(payment_reconciliation_delta)::DECIMAL(18, 2)
                 < 0.05 * greatest(f.revenue_total, 1)::DECIMAL(18, 2)
       ) / nullif(count(*), 0) AS pct_reconciled_within_5pct,
       (SELECT count(*) FROM order_item_revenue) AS total_items,
       (SELECT count(*) FROM order_item_revenue WHERE product_category_en = 'unknown')
           AS unknown_items,
       (SELECT 100 * avg((product_category_en = 'unknown')::INT) FROM order_item_revenue)
           AS unknown_pct
FROM order_revenue_fact f
