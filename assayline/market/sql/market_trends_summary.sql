-- uses: market_daily_returns
WITH this_year AS (
    SELECT *
    FROM market_daily_returns
    WHERE trade_year = (SELECT max(trade_year) FROM market_daily_returns)
),
ytd AS (
    SELECT index_name,
           first(close ORDER BY trade_date) AS first_close,
           (last(close ORDER BY trade_date) - first_close) / first_close * 100 AS pct
    FROM this_year
    GROUP BY index_name
),
valued AS (SELECT * FROM this_year WHERE index_name = 'CORE 50' ORDER BY trade_date DESC LIMIT 1)
SELECT max(trade_date) AS data_through_date,
       count(DISTINCT index_name) AS total_indices,
       (SELECT index_name FROM ytd ORDER BY pct DESC, index_name LIMIT 1) AS best_ytd_index,
       (SELECT max(pct) FROM ytd) AS best_ytd_return_pct,
       (SELECT index_name FROM ytd ORDER BY pct, index_name LIMIT 1) AS worst_ytd_index,
       (SELECT min(pct) FROM ytd) AS worst_ytd_return_pct,
       (SELECT pe FROM valued) AS benchmark_latest_pe,
       (SELECT pb FROM valued) AS benchmark_latest_pb
FROM market_daily_returns
