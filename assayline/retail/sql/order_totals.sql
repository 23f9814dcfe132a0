SELECT order_id,
       sum(price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2))::DOUBLE AS total_price
FROM raw_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
