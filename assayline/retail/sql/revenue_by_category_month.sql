-- uses: order_item_revenue, order_revenue_fact
SELECT *,
       total_revenue / nullif(sum(total_revenue) OVER month, 0) AS revenue_share_of_month,
       dense_rank() OVER (month ORDER BY total_revenue DESC)::INT AS category_rank_in_month
FROM (
    SELECT order_purchase_month, product_category_en,
           count(DISTINCT order_id) AS total_orders,
           sum(item_total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM order_item_revenue
    JOIN order_revenue_fact USING (order_id)
    WHERE is_revenue_recognised = 1
    GROUP BY ALL
)
WINDOW month AS (PARTITION BY order_purchase_month)
