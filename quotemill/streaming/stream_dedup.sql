-- uses: message_tickers
SELECT * EXCLUDE (feed_id, published_at)
FROM message_tickers
WHERE close_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, close_time ORDER BY published_at, msg_offset) = 1
