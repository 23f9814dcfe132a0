-- uses: order_totals
WITH delivered AS (
    SELECT timezone('UTC', order_purchase_timestamp)::DATE AS bought, total_price,
           customer_unique_id AS person
    FROM raw_orders
    LEFT JOIN order_totals USING (order_id)
    LEFT JOIN (SELECT * FROM raw_customers WHERE customer_zip_code_prefix > 0) USING (customer_id)
    WHERE order_id IS NOT NULL AND lower(order_status) = 'delivered' AND bought IS NOT NULL
),
years AS (
    SELECT year(bought)::INT AS order_year, max(bought) AS anchor FROM delivered GROUP BY ALL
),
snapshots AS (
    SELECT order_year, person, count(*) AS orders, sum(total_price::DECIMAL(18, 2)) AS spend,
           percent_rank() OVER (PARTITION BY order_year ORDER BY spend NULLS FIRST) AS standing,
           CASE WHEN standing >= 0.85 THEN 'VIP'
                WHEN orders >= 7 OR (orders >= 2 AND standing >= 0.40) THEN 'Core Customer'
                ELSE 'Casual Buyer'
           END AS persona
    FROM years
    JOIN delivered ON bought BETWEEN anchor - INTERVAL 12 MONTH AND anchor
    WHERE person IS NOT NULL
    GROUP BY order_year, person
),
history AS (
    SELECT order_year, orders, spend, coalesce(persona, 'Inactive/Historical') AS to_persona,
           lag(to_persona, 1, 'New') OVER (PARTITION BY person ORDER BY order_year) AS from_persona
    FROM (SELECT person, min(order_year) AS first_year FROM snapshots GROUP BY person)
    JOIN years ON order_year >= first_year
    LEFT JOIN snapshots USING (order_year, person)
)
SELECT order_year, from_persona, to_persona,
       count(*) AS customers,
       coalesce(sum(orders), 0)::BIGINT AS order_count,
       coalesce(sum(spend), 0)::DOUBLE AS total_spend,
       count(*) / sum(count(*)) OVER (PARTITION BY order_year, from_persona) AS transition_share
FROM history
GROUP BY order_year, from_persona, to_persona
