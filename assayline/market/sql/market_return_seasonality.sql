-- uses: market_daily_returns
SELECT index_name, season_kind, season_value,
       count(*) AS n_days,
       avg(daily_return_pct) AS mean_daily_return,
       stddev_samp(daily_return_pct) AS stddev_daily_return,
       count(*) FILTER (WHERE daily_return_pct > 0) / count(*) AS pct_positive_days
FROM (
    SELECT index_name, daily_return_pct,
           unnest(['month', 'quarter', 'weekday']) AS season_kind,
           unnest([trade_month, trade_quarter, day_of_week]) AS season_value
    FROM market_daily_returns
    WHERE daily_return_pct IS NOT NULL
)
GROUP BY ALL
