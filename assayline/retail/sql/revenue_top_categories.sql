-- uses: revenue_by_category_month
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_category_en)::INT AS place, *
FROM (
    SELECT product_category_en,
           sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
           sum(total_orders)::BIGINT AS total_orders
    FROM revenue_by_category_month
    GROUP BY ALL
)
QUALIFY place <= 10
