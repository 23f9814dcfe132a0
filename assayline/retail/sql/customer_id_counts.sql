SELECT customer_unique_id, count(*) AS customer_ids
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_zip_code_prefix > 0
GROUP BY customer_unique_id
