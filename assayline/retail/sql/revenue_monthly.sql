-- uses: order_revenue_fact
WITH months AS (
    SELECT order_purchase_month AS m, count(*) AS n, sum(revenue_total::DECIMAL(18, 2)) AS revenue
    FROM order_revenue_fact
    WHERE is_revenue_recognised = 1 AND order_purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT t.m AS order_purchase_month,
       t.n AS total_orders,
       t.revenue::DOUBLE AS total_revenue,
       t.revenue::DOUBLE / t.n AS aov,
       (t.revenue - month_ago.revenue)::DOUBLE / nullif(month_ago.revenue::DOUBLE, 0) * 100
           AS revenue_mom_pct,
       (t.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue::DOUBLE, 0) * 100
           AS revenue_yoy_pct,
       sum(t.revenue) OVER (ORDER BY t.m ROWS 2 PRECEDING)::DOUBLE AS revenue_rolling_3m,
       sum(t.revenue) OVER (ORDER BY t.m ROWS 5 PRECEDING)::DOUBLE AS revenue_rolling_6m
FROM months t
LEFT JOIN months month_ago ON month_ago.m + INTERVAL 1 MONTH = t.m
LEFT JOIN months year_ago ON year_ago.m + INTERVAL 12 MONTH = t.m
