-- uses: message_tickers
SELECT symbol, msg_offset, close_time, last_price, bid_price, ask_price, price_change_percent,
       trend, count(*) OVER (PARTITION BY symbol) AS messages
FROM message_tickers
QUALIFY row_number() OVER (
  PARTITION BY symbol ORDER BY close_time DESC NULLS LAST, published_at DESC, msg_offset DESC) = 1
