-- uses: revenue_by_state_month
SELECT customer_state,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       sum(total_orders)::BIGINT AS total_orders,
       avg(aov) AS avg_aov
FROM revenue_by_state_month
GROUP BY ALL
