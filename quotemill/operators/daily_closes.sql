-- uses: dated_history
SELECT symbol, close_date, last_price AS close_price
FROM dated_history
WHERE last_price > 0
QUALIFY row_number() OVER (
  PARTITION BY symbol, close_date ORDER BY close_time DESC, last_price DESC) = 1
