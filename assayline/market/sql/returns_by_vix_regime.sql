-- uses: market_daily_volatility
SELECT index_name,
       coalesce(v.vix_regime, 'unknown') AS vix_regime,
       count(*) AS n_days,
       count(*) / sum(count(*)) OVER (PARTITION BY index_name) AS share_of_days,
       avg(daily_return_pct) AS mean_daily_return,
       stddev_samp(daily_return_pct) AS stddev_daily_return,
       count(*) FILTER (WHERE daily_return_pct > 0) / count(*) AS pct_positive_days,
       min(drawdown_pct) AS worst_drawdown_pct
FROM market_daily_volatility v
WHERE daily_return_pct IS NOT NULL
GROUP BY index_name, v.vix_regime
