-- uses: market_daily_volatility
WITH days AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS trade_month_date
    FROM market_daily_volatility
),
months AS (
    SELECT index_name, index_category, trade_month_date,
           avg(high_low_spread_pct) AS avg_high_low_spread_pct,
           avg(true_range) AS avg_true_range,
           stddev_samp(daily_return_pct) AS monthly_vol_stdev,
           sum(coalesce(daily_return_pct, 0)) AS monthly_return_pct,
           min(drawdown_pct) AS max_drawdown_in_month,
           avg(vix_close) AS avg_vix_in_month
    FROM days
    GROUP BY ALL
),
dominant AS (
    SELECT index_name, trade_month_date, first(vix_regime ORDER BY n DESC, vix_regime) AS regime
    FROM (
        SELECT index_name, trade_month_date, vix_regime, count(*) AS n
        FROM days
        WHERE vix_regime IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
thresholds AS (
    SELECT index_name,
           list_sort(list(monthly_vol_stdev))[ceil(0.9 * count(*))::INT] AS threshold
    FROM months
    WHERE monthly_vol_stdev IS NOT NULL
    GROUP BY index_name
)
SELECT months.*, regime AS dominant_vix_regime, monthly_vol_stdev > threshold AS instability_flag
FROM months
LEFT JOIN dominant USING (index_name, trade_month_date)
LEFT JOIN thresholds USING (index_name)
