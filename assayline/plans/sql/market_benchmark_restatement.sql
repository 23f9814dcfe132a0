-- uses: sector_momentum
WITH chosen AS (
    SELECT index_name AS benchmark_name
    FROM sector_momentum
    WHERE index_category = 'broad' AND index_name <> 'CORE 50'
    GROUP BY index_name
    ORDER BY count(*) DESC, index_name
    LIMIT 1
),
measured AS (
    SELECT *,
           monthly_return_pct - max(monthly_return_pct) FILTER (WHERE index_name = benchmark_name)
               OVER (PARTITION BY trade_month_date) AS strength
    FROM sector_momentum, chosen
),
restated AS (
    SELECT *,
           avg(strength) OVER (PARTITION BY index_name ORDER BY trade_month_date ROWS 2 PRECEDING)
               AS rolling,
           CASE WHEN rolling > 0 THEN if(monthly_return_pct > 0, 'leading', 'deteriorating')
                WHEN rolling <= 0 THEN if(monthly_return_pct > 0, 'recovering', 'lagging')
           END AS signal
    FROM measured
)
SELECT index_name, trade_month_date, benchmark_name,
       momentum_signal AS old_momentum_signal, signal AS new_momentum_signal,
       relative_strength AS old_relative_strength, strength AS new_relative_strength,
       rolling_rs_3m AS old_rolling_rs_3m, rolling AS new_rolling_rs_3m
FROM restated
WHERE momentum_signal IS DISTINCT FROM signal
