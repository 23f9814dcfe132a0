-- uses: market_daily_returns, market_vix_daily
WITH vix AS (SELECT trade_date, max(close) AS vix_close FROM market_vix_daily GROUP BY trade_date)
SELECT trade_date, index_name, index_category, open, high, low, close, volume, turnover,
       pe, pb, div_yield, is_zero_ohlc, prev_close, daily_return_pct,
       (high - low) / prev_close * 100 AS high_low_spread_pct,
       CASE WHEN prev_close IS NOT NULL
            THEN greatest(high - low, abs(high - prev_close), abs(low - prev_close))
       END AS true_range,
       stddev_samp(daily_return_pct) OVER (history ROWS 20 PRECEDING) AS rolling_vol_21d,
       stddev_samp(daily_return_pct) OVER (history ROWS 62 PRECEDING) AS rolling_vol_63d,
       max(close) OVER (history ROWS 251 PRECEDING) AS rolling_52wk_high,
       (close - rolling_52wk_high) / rolling_52wk_high * 100 AS drawdown_pct,
       vix_close,
       CASE WHEN vix_close < 15 THEN 'low'
            WHEN vix_close < 25 THEN 'moderate'
            WHEN vix_close < 40 THEN 'elevated'
            WHEN vix_close IS NOT NULL THEN 'extreme'
       END AS vix_regime
FROM market_daily_returns
LEFT JOIN vix USING (trade_date)
WINDOW history AS (PARTITION BY index_name ORDER BY trade_date)
