-- uses: market_daily_returns, market_daily_volatility
SELECT trade_date, index_name, r.index_category, r.close, r.daily_return_pct,
       lag(r.daily_return_pct, 1) OVER history AS lag_return_1d,
       lag(r.daily_return_pct, 5) OVER history AS lag_return_5d,
       lag(r.daily_return_pct, 21) OVER history AS lag_return_21d,
       avg(r.close) OVER (history ROWS 4 PRECEDING) AS rolling_mean_5d,
       avg(r.close) OVER (history ROWS 20 PRECEDING) AS rolling_mean_21d,
       rolling_vol_21d, rolling_vol_63d, high_low_spread_pct,
       trade_year, trade_month, trade_quarter, day_of_week, is_month_end, is_quarter_end,
       round(sin(2 * pi() * trade_month / 12), 12) + 0.0 AS month_sin,
       round(cos(2 * pi() * trade_month / 12), 12) + 0.0 AS month_cos,
       round(sin(2 * pi() * day_of_week / 5), 12) + 0.0 AS dow_sin,
       round(cos(2 * pi() * day_of_week / 5), 12) + 0.0 AS dow_cos,
       vix_close, r.pe, r.pb, r.div_yield
FROM market_daily_returns r
JOIN market_daily_volatility USING (index_name, trade_date)
WINDOW history AS (PARTITION BY index_name ORDER BY trade_date)
