-- uses: message_tickers
SELECT msg_offset, feed_id, published_at, symbol FROM message_tickers
