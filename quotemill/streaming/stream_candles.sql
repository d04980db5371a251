-- uses: message_tickers
SELECT symbol, time_bucket(INTERVAL 6 HOUR, close_time, 'UTC') AS window_start,
       first(last_price ORDER BY close_time, last_price) AS candle_open,
       max(last_price) AS candle_high, min(last_price) AS candle_low,
       last(last_price ORDER BY close_time, last_price) AS candle_close, count(*) AS messages
FROM message_tickers
WHERE close_time IS NOT NULL AND last_price > 0
GROUP BY ALL
