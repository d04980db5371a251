-- uses: message_tickers
SELECT * EXCLUDE (feed_id, published_at) FROM message_tickers
