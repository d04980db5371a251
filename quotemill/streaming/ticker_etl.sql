-- uses: message_tickers
SELECT * EXCLUDE (msg_offset, feed_id, published_at) FROM message_tickers
