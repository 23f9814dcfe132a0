-- uses: revenue_monthly
SELECT row_number() OVER (ORDER BY revenue_mom_pct DESC, order_purchase_month)::INT AS place,
       order_purchase_month, total_revenue, revenue_mom_pct
FROM revenue_monthly
WHERE revenue_mom_pct IS NOT NULL
QUALIFY place <= 10
