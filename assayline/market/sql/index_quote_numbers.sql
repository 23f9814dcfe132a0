-- Every quote line with its cells read, and with its registry row if it has one.
SELECT source_file, index_name, index_category, landed_at, date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS trade_date,
       cell[1] AS open, cell[2] AS high, cell[3] AS low, cell[4] AS close,
       CASE WHEN has_volume THEN cell[5] END AS volume,
       CASE WHEN has_volume THEN cell[6] END AS turnover,
       cell[7] AS pe, cell[8] AS pb, cell[9] AS div_yield
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [open_text, high_text, low_text, close_text, volume_text, turnover_text,
                      pe_text, pb_text, div_yield_text]] AS cell
    FROM index_quotes
)
LEFT JOIN index_registry USING (source_file)
