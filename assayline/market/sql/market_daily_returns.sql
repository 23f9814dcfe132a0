-- uses: market_index_daily
SELECT *,
       (close - prev_close) / prev_close * 100 AS daily_return_pct,
       year(trade_date)::INT AS trade_year,
       month(trade_date)::INT AS trade_month,
       quarter(trade_date)::INT AS trade_quarter,
       weekofyear(trade_date)::INT AS trade_week,
       (dayofweek(trade_date) + 1)::INT AS day_of_week,
       day(trade_date + 1) = 1 AS is_month_end,
       quarter(trade_date + 1) <> quarter(trade_date) AS is_quarter_end
FROM (
    SELECT *, lag(close) OVER (PARTITION BY index_name ORDER BY trade_date) AS prev_close
    FROM market_index_daily
    WHERE NOT is_zero_ohlc
)
