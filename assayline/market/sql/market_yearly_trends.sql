-- uses: market_monthly_trends
WITH years AS (
    SELECT trade_year, index_name, index_category,
           count(*) AS total_months,
           sum(total_trading_days)::BIGINT AS total_trading_days,
           sum(monthly_return_pct) AS annual_return_pct,
           max(monthly_return_pct) AS max_monthly_return,
           min(monthly_return_pct) AS min_monthly_return,
           avg(monthly_return_pct) AS avg_monthly_return,
           avg(avg_pe) AS avg_pe, avg(avg_pb) AS avg_pb,
           min(trade_month_date) AS year_start_date
    FROM market_monthly_trends
    GROUP BY ALL
)
SELECT y.*, y.annual_return_pct - earlier.annual_return_pct AS return_yoy_pct
FROM years y
LEFT JOIN years earlier
       ON earlier.index_name = y.index_name AND earlier.trade_year + 1 = y.trade_year
