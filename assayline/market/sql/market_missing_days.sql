-- uses: market_daily_returns
SELECT steps.*, count(*) AS missed_days
FROM (
    SELECT index_name,
           lag(trade_date) OVER (PARTITION BY index_name ORDER BY trade_date) AS last_date_before,
           trade_date AS first_date_after
    FROM market_daily_returns
) steps
JOIN (SELECT trade_date FROM market_daily_returns WHERE index_name = 'CORE 50')
  ON trade_date > last_date_before AND trade_date < first_date_after
GROUP BY ALL
