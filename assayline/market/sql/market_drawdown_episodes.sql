-- uses: market_daily_volatility
WITH days AS (
    SELECT index_name, trade_date, drawdown_pct,
           lead(trade_date) OVER history AS next_date,
           row_number() OVER history
               - row_number() OVER (PARTITION BY index_name, drawdown_pct < 0 ORDER BY trade_date)
               AS island
    FROM market_daily_volatility
    WINDOW history AS (PARTITION BY index_name ORDER BY trade_date)
)
SELECT index_name,
       min(trade_date) AS start_date,
       max(trade_date) AS end_date,
       count(*) AS n_days,
       min(drawdown_pct) AS max_drawdown_pct,
       first(trade_date ORDER BY drawdown_pct, trade_date) AS trough_date,
       last(next_date ORDER BY trade_date) AS recovery_date
FROM days
WHERE drawdown_pct < 0
GROUP BY index_name, island
