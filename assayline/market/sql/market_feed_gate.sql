-- uses: market_daily_returns, market_vix_daily
WITH feeds AS (
    SELECT if(index_name = 'CORE 50', 'benchmark', 'index') AS feed_role, source_file, index_name,
           (SELECT max(trade_date) FROM market_daily_returns AS own
            WHERE own.index_name = index_registry.index_name) AS last_date,
           if(source_file IN (SELECT source_file FROM index_quotes), NULL, 'absent') AS lack
    FROM index_registry
    UNION ALL
    SELECT 'benchmark', NULL, 'CORE 50', NULL, 'unregistered'
    WHERE 'CORE 50' NOT IN (SELECT index_name FROM index_registry)
    UNION ALL
    SELECT 'vix', NULL, NULL, (SELECT max(trade_date) FROM market_vix_daily),
           if(EXISTS (FROM vix_quotes), NULL, 'absent')
),
judged AS (
    SELECT feed_role, source_file, index_name, last_date,
           if(last_date IS NULL, NULL, count(trade_date)) AS trading_days_behind,
           coalesce(lack, CASE WHEN last_date IS NULL THEN 'unusable'
                               WHEN count(trade_date) > 0 THEN 'stale'
                               ELSE 'current' END) AS status,
           lack IS NOT NULL OR (feed_role = 'benchmark' AND last_date IS NULL) AS blocks_refresh
    FROM feeds
    LEFT JOIN (SELECT DISTINCT trade_date FROM market_daily_returns) ON trade_date > last_date
    GROUP BY feed_role, source_file, index_name, last_date, lack
)
SELECT *, NOT bool_or(blocks_refresh) OVER () AS refresh_allowed
FROM judged
