-- Every line of the volatility index with its cells read.
SELECT date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS trade_date,
       cell[1] AS open, cell[2] AS high, cell[3] AS low, cell[4] AS close,
       cell[5] AS previous_close, cell[6] AS change_abs, cell[7] AS change_pct
FROM (
    SELECT date_text,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [open_text, high_text, low_text, close_text, previous_close_text,
                      change_abs_text, change_pct_text]] AS cell
    FROM vix_quotes
)
