-- uses: message_tickers
SELECT symbol, close_time, count(*) AS messages, count(DISTINCT feed_id) > 1 AS across_feeds,
       min(last_price) AS low_price, max(last_price) AS high_price,
       first(last_price ORDER BY published_at, msg_offset) AS first_price,
       last(last_price ORDER BY published_at, msg_offset) AS final_price
FROM message_tickers
WHERE close_time IS NOT NULL AND last_price IS NOT NULL
GROUP BY symbol, close_time
HAVING count(DISTINCT last_price) > 1
