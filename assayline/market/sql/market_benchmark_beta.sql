-- uses: market_daily_returns
WITH pairs AS (
    SELECT i.index_name, i.trade_year, i.daily_return_pct AS y, b.daily_return_pct AS x
    FROM market_daily_returns i
    JOIN market_daily_returns b ON b.trade_date = i.trade_date AND b.index_name = 'CORE 50'
    WHERE i.daily_return_pct IS NOT NULL AND b.daily_return_pct IS NOT NULL
)
SELECT index_name, trade_year, count(*) AS n_days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       avg(y - x) AS mean_excess_return,
       stddev_samp(y - x) AS tracking_error
FROM pairs
GROUP BY ALL
