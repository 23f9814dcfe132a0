-- uses: revenue_monthly
SELECT order_purchase_month, total_orders,
       round(COLUMNS('revenue|aov')::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS '\0'
FROM revenue_monthly
