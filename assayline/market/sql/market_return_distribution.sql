-- uses: market_daily_returns
WITH centred AS (
    SELECT index_name, trade_year, daily_return_pct AS r,
           r - avg(r) OVER (PARTITION BY index_name, trade_year) AS d
    FROM market_daily_returns
    WHERE daily_return_pct IS NOT NULL
),
years AS (
    SELECT index_name, trade_year, count(*) AS n, avg(r) AS mean, stddev_samp(r) AS deviation,
           CASE WHEN min(r) < max(r) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skew,
           CASE WHEN min(r) < max(r) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS excess,
           count(*) FILTER (WHERE r > 0) AS rising,
           list_sort(list(r)) AS sorted
    FROM centred
    GROUP BY ALL
)
SELECT index_name, trade_year, n AS n_trading_days,
       mean AS mean_daily_return,
       deviation AS stddev_daily_return,
       if(abs(skew) < 1e-9, 0, skew) AS skewness_daily_return,
       if(abs(excess) < 1e-9, 0, excess) AS kurtosis_daily_return,
       rising / n AS pct_positive_days,
       sorted[n] AS max_daily_return,
       sorted[1] AS min_daily_return,
       sorted[ceil(0.05 * n)::INT] AS percentile_5th,
       sorted[ceil(0.25 * n)::INT] AS percentile_25th,
       sorted[ceil(0.75 * n)::INT] AS percentile_75th,
       sorted[ceil(0.95 * n)::INT] AS percentile_95th,
       CASE WHEN deviation > 0 THEN mean / deviation * sqrt(252) END AS sharpe_proxy
FROM years
