-- uses: sector_monthly_returns
SELECT *,
       avg(relative_strength) OVER (history ROWS 2 PRECEDING) AS rolling_rs_3m,
       avg(relative_strength) OVER (history ROWS 5 PRECEDING) AS rolling_rs_6m,
       CASE WHEN rolling_rs_3m > 0 THEN if(monthly_return_pct > 0, 'leading', 'deteriorating')
            WHEN rolling_rs_3m <= 0 THEN if(monthly_return_pct > 0, 'recovering', 'lagging')
       END AS momentum_signal
FROM sector_monthly_returns
WINDOW history AS (PARTITION BY index_name ORDER BY trade_month_date)
