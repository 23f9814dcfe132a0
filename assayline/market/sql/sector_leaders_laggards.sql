-- uses: sector_monthly_returns
WITH places AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY trade_month_date ORDER BY sector_rank_in_month, index_name
           ) AS from_top,
           row_number() OVER (
               PARTITION BY trade_month_date ORDER BY sector_rank_in_month DESC, index_name
           ) AS from_bottom
    FROM sector_monthly_returns
    WHERE index_category = 'sector'
)
SELECT trade_month_date, position_label, index_name, monthly_return_pct, relative_strength,
       sector_rank_in_month
FROM (
    SELECT *, 'leader_' || from_top AS position_label FROM places WHERE from_top <= 3
    UNION ALL
    SELECT *, 'laggard_' || from_bottom FROM places WHERE from_bottom <= 3
)
