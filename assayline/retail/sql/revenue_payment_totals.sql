-- uses: revenue_by_payment_month
SELECT primary_payment_type,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       sum(total_orders)::BIGINT AS total_orders,
       avg(avg_installments) AS avg_installments,
       100 * avg(share_of_month_revenue) AS avg_share_of_month_pct
FROM revenue_by_payment_month
GROUP BY ALL
