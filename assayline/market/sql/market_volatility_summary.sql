-- uses: market_daily_volatility
WITH last_day AS (
    SELECT *
    FROM market_daily_volatility
    WHERE trade_date = (SELECT max(trade_date) FROM market_daily_volatility)
),
measured AS (
    SELECT index_name, round(rolling_vol_21d, 9) AS vol
    FROM last_day
    WHERE rolling_vol_21d IS NOT NULL
),
core AS (SELECT * FROM last_day WHERE index_name = 'CORE 50')
SELECT max(trade_date) AS data_through_date,
       (SELECT index_name FROM measured ORDER BY vol DESC, index_name LIMIT 1)
           AS most_volatile_index_21d,
       (SELECT index_name FROM measured ORDER BY vol, index_name LIMIT 1)
           AS least_volatile_index_21d,
       (SELECT rolling_vol_21d FROM core) AS benchmark_current_vol_21d,
       (SELECT vix_close FROM core) AS current_vix_close,
       (SELECT vix_regime FROM core) AS current_vix_regime,
       max(vix_close) AS highest_ever_vix,
       first(trade_date ORDER BY vix_close DESC, trade_date) FILTER (WHERE vix_close IS NOT NULL)
           AS highest_ever_vix_date,
       min(drawdown_pct) FILTER (WHERE index_name = 'CORE 50') AS max_benchmark_drawdown_ever
FROM market_daily_volatility
