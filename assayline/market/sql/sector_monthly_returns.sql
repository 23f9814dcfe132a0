-- uses: market_daily_returns
WITH months AS (
    SELECT make_date(trade_year, trade_month, 1) AS trade_month_date,
           index_name, index_category, trade_year, trade_month,
           max(close) AS monthly_high,
           min(close) AS monthly_low,
           first(close ORDER BY trade_date) AS month_open,
           last(close ORDER BY trade_date) AS month_close,
           (month_close - month_open) / month_open * 100 AS monthly_return_pct,
           (monthly_high - monthly_low) / month_open * 100 AS monthly_range_pct
    FROM market_daily_returns
    WHERE index_category IN ('sector', 'broad')
    GROUP BY index_name, index_category, trade_year, trade_month
)
SELECT *,
       max(monthly_return_pct) FILTER (WHERE index_name = 'CORE 50')
           OVER (PARTITION BY trade_month_date) AS benchmark_monthly_return,
       monthly_return_pct - benchmark_monthly_return AS relative_strength,
       dense_rank() OVER (PARTITION BY trade_month_date ORDER BY monthly_return_pct DESC)::INT
           AS sector_rank_in_month
FROM months
