-- uses: revenue_summary
SELECT check_name, got::DOUBLE AS got, expected::DOUBLE AS expected, comparison,
       coalesce(if(comparison = '<', got < expected, got = expected), false) AS passed
FROM (
    SELECT 'silver_no_negative_payments', count(*), 0, '=='
    FROM payments_clean WHERE payment_value < 0
    UNION ALL
    SELECT 'silver_payments_rollup_is_order_grain', count(*) - count(DISTINCT order_id), 0, '=='
    FROM payments_per_order
    UNION ALL
    SELECT 'silver_no_ghost_orders_in_fact', count(*), 0, '=='
    FROM order_revenue_fact ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'silver_category_unknown_rate_under_5pct',
           round(10000 * count(*) FILTER (WHERE product_category_en = 'unknown')
                 / nullif(count(*), 0)) / 100,
           5, '<'
    FROM order_item_revenue
    UNION ALL
    SELECT 'gold_category_share_sums_to_one_per_month', count(*), 0, '=='
    FROM (SELECT 1 FROM revenue_by_category_month GROUP BY order_purchase_month
          HAVING round(sum(revenue_share_of_month), 2) <> 1)
    UNION ALL
    SELECT 'gold_state_share_sums_to_one_per_month', count(*), 0, '=='
    FROM (SELECT 1 FROM revenue_by_state_month GROUP BY order_purchase_month
          HAVING round(sum(revenue_share_of_month), 2) <> 1)
    UNION ALL
    SELECT 'gold_payment_type_share_sums_to_one_per_month', count(*), 0, '=='
    FROM (SELECT 1 FROM revenue_by_payment_month GROUP BY order_purchase_month
          HAVING round(sum(share_of_month_revenue), 2) <> 1)
    UNION ALL
    SELECT 'gold_exec_summary_is_single_row', count(*), 1, '==' FROM revenue_summary
) checks(check_name, got, expected, comparison)
