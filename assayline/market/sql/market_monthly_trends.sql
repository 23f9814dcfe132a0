-- uses: market_daily_returns
WITH months AS (
    SELECT make_date(trade_year, trade_month, 1) AS trade_month_date,
           index_name, index_category, trade_year, trade_month,
           count(*) AS total_trading_days,
           avg(daily_return_pct) AS avg_daily_return_pct,
           avg(pe) AS avg_pe, avg(pb) AS avg_pb, avg(div_yield) AS avg_div_yield,
           first(close ORDER BY trade_date) AS month_open,
           last(close ORDER BY trade_date) AS month_close,
           (month_close - month_open) / month_open * 100 AS monthly_return_pct
    FROM market_daily_returns
    GROUP BY index_name, index_category, trade_year, trade_month
)
SELECT m.*,
       m.monthly_return_pct - month_ago.monthly_return_pct AS return_mom_pct,
       m.monthly_return_pct - year_ago.monthly_return_pct AS return_yoy_pct,
       sum(m.monthly_return_pct) OVER (history ROWS 2 PRECEDING) AS rolling_return_3m,
       sum(m.monthly_return_pct) OVER (history ROWS 5 PRECEDING) AS rolling_return_6m
FROM months m
LEFT JOIN months month_ago
       ON month_ago.index_name = m.index_name
      AND month_ago.trade_month_date + INTERVAL 1 MONTH = m.trade_month_date
LEFT JOIN months year_ago
       ON year_ago.index_name = m.index_name
      AND year_ago.trade_month_date + INTERVAL 12 MONTH = m.trade_month_date
WINDOW history AS (PARTITION BY m.index_name ORDER BY m.trade_month_date)
