-- uses: dated_history
SELECT symbol, close_date, quote_volume AS turnover
FROM dated_history
WHERE quote_volume > 0
QUALIFY row_number() OVER (
  PARTITION BY symbol, close_date ORDER BY close_time DESC, quote_volume DESC) = 1
