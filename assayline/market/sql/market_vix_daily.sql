-- uses: vix_quote_numbers
SELECT * EXCLUDE (date_text)
FROM vix_quote_numbers
WHERE trade_date IS NOT NULL AND close > 0
