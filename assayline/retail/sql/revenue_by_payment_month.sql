-- uses: order_revenue_fact
SELECT *,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY order_purchase_month), 0)
           AS share_of_month_revenue
FROM (
    SELECT order_purchase_month, primary_payment_type,
           count(*) AS total_orders,
           sum(revenue_total::DECIMAL(18, 2))::DOUBLE AS total_revenue,
           avg(installments_max) AS avg_installments
    FROM order_revenue_fact
    WHERE is_revenue_recognised = 1 AND primary_payment_type IS NOT NULL
    GROUP BY ALL
)
