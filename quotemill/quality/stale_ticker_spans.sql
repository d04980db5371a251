-- uses: message_tickers
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, symbol
                               ORDER BY published_at DESC, msg_offset DESC) AS from_end,
         from_end - row_number() OVER (PARTITION BY feed_id, symbol, last_id
                                       ORDER BY published_at DESC, msg_offset DESC) AS span
  FROM message_tickers
  WHERE last_id IS NOT NULL
)
SELECT arg_max(msg_offset, from_end) AS first_offset, feed_id, symbol, last_id,
       min(published_at) AS stale_from, max(published_at) AS stale_until, count(*) AS messages,
       min(from_end) = 1 AS ongoing
FROM numbered
GROUP BY feed_id, symbol, last_id, span
HAVING stale_until >= stale_from + INTERVAL 48 HOUR
