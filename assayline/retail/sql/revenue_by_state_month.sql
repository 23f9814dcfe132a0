-- uses: order_revenue_fact
SELECT *,
       total_revenue / total_orders AS aov,
       total_revenue / nullif(sum(total_revenue) OVER month, 0) AS revenue_share_of_month,
       dense_rank() OVER (month ORDER BY total_revenue DESC)::INT AS state_rank_in_month
FROM (
    SELECT order_purchase_month, customer_state,
           count(*) AS total_orders,
           count(DISTINCT customer_unique_id) AS total_customers,
           sum(revenue_total::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM order_revenue_fact
    WHERE is_revenue_recognised = 1 AND customer_state IS NOT NULL
    GROUP BY ALL
)
WINDOW month AS (PARTITION BY order_purchase_month)
