-- uses: sector_momentum
WITH signals AS (
    SELECT * FROM sector_momentum WHERE index_category = 'sector' AND momentum_signal IS NOT NULL
)
SELECT earlier.momentum_signal AS from_signal,
       later.momentum_signal AS to_signal,
       count(*) AS transitions,
       count(DISTINCT later.index_name) AS sectors,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.momentum_signal) AS transition_share,
       avg(later.relative_strength) AS avg_next_relative_strength
FROM signals earlier
JOIN signals later
  ON later.index_name = earlier.index_name
 AND later.trade_month_date = earlier.trade_month_date + INTERVAL 1 MONTH
GROUP BY earlier.momentum_signal, later.momentum_signal
