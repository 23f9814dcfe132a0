-- uses: customer_spend_percentile
SELECT list_name, customer_unique_id, total_price_unique_cust, spend_percentile, value_segment
FROM (
    SELECT 'top_10' AS list_name, *
    FROM customer_spend_percentile
    QUALIFY row_number() OVER (ORDER BY spend_percentile DESC, customer_unique_id) <= 10
    UNION ALL
    SELECT 'band_60_70', *
    FROM customer_spend_percentile
    WHERE spend_percentile BETWEEN 0.6 AND 0.7
)
