WITH points AS (
    SELECT CASE WHEN regexp_full_match(geolocation_zip_code_prefix, ' *[+-]?\d+ *')
                THEN try_cast(geolocation_zip_code_prefix AS INT) END AS zip_code_prefix,
           upper(trim(geolocation_state, ' ')) AS geo_state,
           lower(trim(geolocation_city, ' ')) AS city,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [geolocation_lat, geolocation_lng]] AS degrees
    FROM raw_geolocation
)
SELECT zip_code_prefix, geo_state,
       avg(degrees[1]) AS avg_lat, avg(degrees[2]) AS avg_lng, min(city) AS geo_city
FROM points
WHERE zip_code_prefix IS NOT NULL
GROUP BY ALL
