-- uses: geo_zip_lookup
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city_std,
       upper(trim(c.customer_state, ' ')) AS customer_state,
       avg_lat AS customer_lat, avg_lng AS customer_lng
FROM raw_customers c
LEFT JOIN geo_zip_lookup
       ON zip_code_prefix = customer_zip_code_prefix
      AND geo_state = upper(trim(c.customer_state, ' '))
WHERE customer_id IS NOT NULL AND customer_zip_code_prefix > 0
