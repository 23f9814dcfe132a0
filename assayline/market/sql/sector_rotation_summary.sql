-- uses: sector_monthly_returns
WITH through AS (SELECT max(trade_month_date) AS last_month FROM sector_monthly_returns),
sectors AS (SELECT * FROM sector_monthly_returns WHERE index_category = 'sector'),
latest AS (
    SELECT index_name, round(relative_strength, 9) AS strength
    FROM sectors
    WHERE trade_month_date = (SELECT last_month FROM through) AND relative_strength IS NOT NULL
),
ytd AS (
    SELECT index_name, sum(monthly_return_pct) AS pct
    FROM sectors
    WHERE trade_year = (SELECT year(last_month) FROM through)
    GROUP BY index_name
),
best AS (SELECT * FROM ytd ORDER BY round(pct, 9) DESC, index_name LIMIT 1),
worst AS (SELECT * FROM ytd ORDER BY round(pct, 9), index_name LIMIT 1)
SELECT last_month AS data_through_date,
       (SELECT index_name FROM latest ORDER BY strength DESC, index_name LIMIT 1)
           AS current_leading_sector,
       (SELECT index_name FROM latest ORDER BY strength, index_name LIMIT 1)
           AS current_lagging_sector,
       (SELECT index_name FROM best) AS best_sector_ytd,
       (SELECT index_name FROM worst) AS worst_sector_ytd,
       (SELECT pct FROM best) AS best_sector_ytd_return_pct,
       (SELECT pct FROM worst) AS worst_sector_ytd_return_pct
FROM through
