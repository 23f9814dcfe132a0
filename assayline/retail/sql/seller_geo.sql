-- uses: geo_zip_lookup
SELECT s.*, avg_lat AS seller_lat, avg_lng AS seller_lng
FROM (
    SELECT seller_id,
           CASE WHEN regexp_full_match(seller_zip_code_prefix, ' *[+-]?\d+ *')
                THEN try_cast(seller_zip_code_prefix AS INT) END AS seller_zip_code_prefix,
           lower(trim(seller_city, ' ')) AS seller_city_std,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM raw_sellers
    WHERE seller_id IS NOT NULL
) s
LEFT JOIN geo_zip_lookup ON zip_code_prefix = seller_zip_code_prefix AND geo_state = seller_state
