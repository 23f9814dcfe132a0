-- uses: market_monthly_trends
WITH earlier_days AS (
    SELECT *
    FROM index_quote_numbers
    WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close > 0
      AND timezone('UTC', landed_at)
          < (SELECT date_trunc('month', timezone('UTC', max(landed_at))) FROM index_quotes)
    QUALIFY row_number() OVER (
        PARTITION BY index_name, trade_date
        ORDER BY close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
),
earlier_months AS (
    SELECT index_name,
           date_trunc('month', trade_date)::DATE AS trade_month_date,
           count(*) AS old_days,
           first(close ORDER BY trade_date) AS old_open,
           last(close ORDER BY trade_date) AS old_close
    FROM earlier_days
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    GROUP BY ALL
)
SELECT index_name, trade_month_date,
       CASE WHEN old_days IS NULL THEN 'insert'
            WHEN total_trading_days IS NULL THEN 'delete'
            ELSE 'update'
       END AS change_type,
       old_days AS old_trading_days,
       total_trading_days AS new_trading_days,
       (old_close - old_open) / old_open * 100 AS old_return_pct,
       monthly_return_pct AS new_return_pct
FROM earlier_months
FULL JOIN market_monthly_trends USING (index_name, trade_month_date)
WHERE old_days IS DISTINCT FROM total_trading_days
   OR old_open IS DISTINCT FROM month_open
   OR old_close IS DISTINCT FROM month_close
