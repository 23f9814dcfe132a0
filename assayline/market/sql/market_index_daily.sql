-- uses: index_quote_numbers
SELECT trade_date, index_name, index_category, open, high, low, close, volume, turnover,
       pe, pb, div_yield, open IS NULL OR high IS NULL OR low IS NULL AS is_zero_ohlc
FROM index_quote_numbers
WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY index_name, trade_date
    ORDER BY close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             volume DESC NULLS LAST, turnover DESC NULLS LAST, pe DESC NULLS LAST,
             pb DESC NULLS LAST, div_yield DESC NULLS LAST
) = 1
