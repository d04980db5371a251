-- uses: dated_history
SELECT symbol, close_date, price_change, coalesce(price_change > 0, false) AS trend
FROM dated_history
QUALIFY row_number() OVER (
  PARTITION BY symbol, close_date ORDER BY close_time DESC, price_change DESC NULLS LAST) = 1
