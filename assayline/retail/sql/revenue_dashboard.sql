-- uses: revenue_monthly, revenue_by_category_month, revenue_by_state_month
-- uses: revenue_by_payment_month, revenue_summary
WITH points AS (
    SELECT unnest(['monthly_revenue', 'mom_pct', 'rolling_3m']) AS tile, order_purchase_month,
           unnest([total_revenue, revenue_mom_pct, revenue_rolling_3m]) AS value
    FROM revenue_monthly
),
totals AS (
    SELECT tile, label, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS value
    FROM (
        SELECT 'categories' AS tile, product_category_en AS label, total_revenue
        FROM revenue_by_category_month
        UNION ALL
        SELECT 'states', customer_state, total_revenue FROM revenue_by_state_month
        UNION ALL
        SELECT 'payment_types', primary_payment_type, total_revenue FROM revenue_by_payment_month
    )
    GROUP BY tile, label
)
SELECT tile, row_number() OVER (PARTITION BY tile ORDER BY order_purchase_month)::INT AS place,
       strftime(order_purchase_month, '%Y-%m') AS label, value,
       NULL::DOUBLE AS share, NULL::VARCHAR AS value_text
FROM points
UNION ALL
SELECT tile, row_number() OVER (PARTITION BY tile ORDER BY value DESC, label)::INT, label, value,
       value / nullif(sum(value) OVER (PARTITION BY tile), 0), NULL
FROM totals
UNION ALL
SELECT 'scorecard', unnest(range(1, 10))::INT,
       unnest(['total_orders', 'total_revenue', 'last_12m_revenue', 'prior_12m_revenue', 'aov',
               'yoy_growth_pct', 'top_category', 'top_customer_state', 'top_payment_type']),
       unnest([total_orders, total_revenue, last_12m_revenue, prior_12m_revenue, aov,
               yoy_growth_pct]),
       NULL,
       unnest([NULL, NULL, NULL, NULL, NULL, NULL, top_category, top_customer_state,
               top_payment_type])
FROM revenue_summary
