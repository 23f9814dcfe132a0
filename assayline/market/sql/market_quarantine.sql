SELECT source_file, date_text, open_text, high_text, low_text, close_text, volume_text,
       turnover_text, pe_text, pb_text, div_yield_text, landed_at,
       CASE WHEN source_file NOT IN (SELECT source_file FROM index_registry) THEN 'unregistered'
            WHEN (regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
                  AND try_cast(date_text AS DATE) IS NOT NULL) IS NOT TRUE THEN 'bad_date'
            WHEN (regexp_full_match(close_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(close_text AS DOUBLE))
                  AND try_cast(close_text AS DOUBLE) > 0) IS NOT TRUE THEN 'bad_close'
       END AS outcome
FROM index_quotes
WHERE outcome IS NOT NULL
