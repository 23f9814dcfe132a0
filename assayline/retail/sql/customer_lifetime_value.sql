-- uses: order_revenue_fact
WITH bought AS (
    SELECT customer_unique_id, order_purchase_month, revenue_total::DECIMAL(18, 2) AS revenue,
           min(order_purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_revenue_fact
    WHERE is_revenue_recognised = 1
          AND order_purchase_month IS NOT NULL AND customer_unique_id IS NOT NULL
),
grid AS (
    FROM (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_customers
          FROM bought GROUP BY cohort_month)
    JOIN (SELECT DISTINCT order_purchase_month FROM bought) ON order_purchase_month >= cohort_month
)
SELECT cohort_month, order_purchase_month,
       datediff('month', cohort_month, order_purchase_month)::INT AS months_since_first,
       cohort_customers,
       count(DISTINCT customer_unique_id) AS active_customers,
       count(customer_unique_id) AS total_orders,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       active_customers / cohort_customers AS retention_rate,
       (sum(sum(revenue)) OVER (PARTITION BY cohort_month ORDER BY order_purchase_month))::DOUBLE
           / cohort_customers AS lifetime_value
FROM grid
LEFT JOIN bought USING (cohort_month, order_purchase_month)
GROUP BY cohort_month, order_purchase_month, cohort_customers
