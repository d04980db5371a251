-- uses: archived_tickers, message_tickers
SELECT feed_id, ds, pos, symbol, close_time, last_price
FROM archived_tickers archived
WHERE NOT EXISTS (
  SELECT 1 FROM message_tickers sent
  WHERE sent.feed_id = archived.feed_id AND sent.symbol = archived.symbol
    AND sent.close_time IS NOT DISTINCT FROM archived.close_time
)
QUALIFY row_number() OVER (PARTITION BY feed_id, symbol, close_time ORDER BY ds, pos) = 1
