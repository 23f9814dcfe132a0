-- uses: revenue_top_categories, revenue_state_totals, revenue_payment_totals
WITH aged AS (
    SELECT revenue_total::DECIMAL(18, 2) AS revenue,
           max(order_purchase_date) OVER () - order_purchase_date AS age
    FROM order_revenue_fact
    WHERE is_revenue_recognised = 1
),
totals AS (
    SELECT count(*) AS total_orders,
           sum(revenue)::DOUBLE AS total_revenue,
           coalesce(sum(revenue) FILTER (WHERE age BETWEEN 0 AND 364), 0)::DOUBLE
               AS last_12m_revenue,
           coalesce(sum(revenue) FILTER (WHERE age BETWEEN 365 AND 729), 0)::DOUBLE
               AS prior_12m_revenue
    FROM aged
)
SELECT *,
       total_revenue / nullif(total_orders, 0) AS aov,
       (last_12m_revenue - prior_12m_revenue) / nullif(prior_12m_revenue, 0) * 100
           AS yoy_growth_pct,
       (SELECT product_category_en FROM revenue_top_categories WHERE place = 1) AS top_category,
       (SELECT first(customer_state ORDER BY s.total_revenue DESC, customer_state)
        FROM revenue_state_totals s) AS top_customer_state,
       (SELECT first(primary_payment_type ORDER BY p.total_revenue DESC, primary_payment_type)
        FROM revenue_payment_totals p) AS top_payment_type
FROM totals
