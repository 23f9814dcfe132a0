-- uses: index_quote_numbers, market_index_daily
WITH landed AS (
    SELECT source_file,
           count(*) AS total,
           count(*) FILTER (WHERE index_name IS NULL) AS unregistered,
           count(index_name) FILTER (WHERE trade_date IS NULL) AS bad_date,
           count(index_name) FILTER (WHERE trade_date IS NOT NULL AND coalesce(close, 0) <= 0)
               AS bad_close,
           count(index_name) FILTER (WHERE trade_date IS NOT NULL AND close > 0) AS valid
    FROM index_quote_numbers
    GROUP BY source_file
),
standing AS (
    SELECT index_name, count(*) AS kept, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM market_index_daily
    GROUP BY index_name
)
SELECT source_file,
       index_name IS NOT NULL AS is_registered,
       coalesce(total, 0) AS rows_landed,
       coalesce(unregistered, 0) AS rows_unregistered,
       coalesce(bad_date, 0) AS rows_bad_date,
       coalesce(bad_close, 0) AS rows_bad_close,
       coalesce(valid - kept, 0) AS rows_superseded,
       coalesce(kept, 0) AS rows_kept,
       first_date, last_date
FROM landed
FULL JOIN index_registry USING (source_file)
LEFT JOIN standing USING (index_name)
