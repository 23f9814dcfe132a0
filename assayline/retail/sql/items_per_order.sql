-- uses: order_item_revenue
SELECT order_id,
       count(*) AS n_items,
       sum(price::DECIMAL(18, 2))::DOUBLE AS gross_revenue,
       sum(freight_value::DECIMAL(18, 2))::DOUBLE AS freight_total,
       sum(item_total_revenue::DECIMAL(18, 2))::DOUBLE AS revenue_total
FROM order_item_revenue
GROUP BY order_id
