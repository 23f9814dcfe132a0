-- uses: market_daily_volatility
WITH RECURSIVE ranges AS MATERIALIZED (
    SELECT index_name, trade_date, close, true_range,
           row_number() OVER (PARTITION BY index_name ORDER BY trade_date) AS n
    FROM market_daily_volatility
    WHERE true_range IS NOT NULL
),
smoothed AS (
    SELECT index_name, max(n) AS n, avg(true_range) AS atr
    FROM ranges
    WHERE n <= 14
    GROUP BY index_name
    HAVING count(*) = 14
    UNION ALL
    SELECT r.index_name, r.n, (13 * s.atr + r.true_range) / 14
    FROM smoothed s
    JOIN ranges r ON r.index_name = s.index_name AND r.n = s.n + 1
)
SELECT index_name, trade_date, close, true_range, atr AS atr_14, atr / close * 100 AS atr_pct
FROM ranges
LEFT JOIN smoothed USING (index_name, n)
