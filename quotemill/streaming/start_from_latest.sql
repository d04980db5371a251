-- uses: message_tickers
SELECT * EXCLUDE (feed_id, published_at)
FROM message_tickers
WHERE published_at >= TIMESTAMPTZ '2025-02-04 00:00:00+00'
