-- uses: message_tickers
WITH quotes AS (
  SELECT *
  FROM message_tickers
  WHERE close_time IS NOT NULL AND last_price > 0
  QUALIFY coalesce(close_time > max(close_time) OVER (
    PARTITION BY symbol ORDER BY published_at, msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT msg_offset, symbol, close_time, last_price, lag(last_price) OVER arrivals AS previous_price,
       trend, 20 * abs(last_price - previous_price) >= previous_price AS jumped,
       trend <> lag(trend) OVER arrivals AS turned
FROM quotes
WINDOW arrivals AS (PARTITION BY symbol ORDER BY published_at, msg_offset)
QUALIFY jumped OR turned
