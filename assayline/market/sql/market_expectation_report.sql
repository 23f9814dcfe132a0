-- uses: market_daily_volatility, sector_monthly_returns, market_monthly_trends
SELECT table_name, rule_name, action, rows_checked, rows_checked - rows_passed AS rows_failed
FROM (
    SELECT 'market_bronze_ingest', 'valid_date', 'drop',
           count(*), count(*) FILTER (WHERE length(date_text) > 0)
    FROM index_quote_numbers WHERE index_name IS NOT NULL
    UNION ALL
    SELECT 'market_bronze_ingest', 'positive_close', 'drop',
           count(*), count(*) FILTER (WHERE close > 0)
    FROM index_quote_numbers WHERE index_name IS NOT NULL
    UNION ALL
    SELECT 'market_vix_daily', 'vix_reasonable_range', 'warn',
           count(*), count(*) FILTER (WHERE close >= 8 AND close <= 100)
    FROM market_vix_daily
    UNION ALL
    SELECT 'market_index_daily', 'ohlc_sanity', 'warn',
           count(*), count(*) FILTER (WHERE is_zero_ohlc OR (low <= close AND close <= high))
    FROM market_index_daily
    UNION ALL
    SELECT 'market_daily_returns', 'return_range_sanity', 'warn',
           count(*), count(*) FILTER (WHERE abs(coalesce(daily_return_pct, 0)) <= 30)
    FROM market_daily_returns
    UNION ALL
    SELECT 'market_daily_volatility', 'true_range_non_negative', 'warn',
           count(*), count(*) FILTER (WHERE coalesce(true_range, 0) >= 0)
    FROM market_daily_volatility
    UNION ALL
    SELECT 'market_daily_volatility', 'drawdown_non_positive', 'warn',
           count(*), count(*) FILTER (WHERE coalesce(drawdown_pct, 0) <= 0)
    FROM market_daily_volatility
    UNION ALL
    SELECT 'sector_monthly_returns', 'return_range_sanity', 'warn',
           count(*), count(*) FILTER (WHERE abs(coalesce(monthly_return_pct, 0)) <= 60)
    FROM sector_monthly_returns
    UNION ALL
    SELECT 'market_monthly_trends', 'monthly_return_range', 'warn',
           count(*), count(*) FILTER (WHERE abs(coalesce(monthly_return_pct, 0)) <= 60)
    FROM market_monthly_trends
) counts(table_name, rule_name, action, rows_checked, rows_passed)
