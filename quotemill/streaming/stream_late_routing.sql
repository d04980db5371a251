-- uses: message_tickers
SELECT msg_offset, feed_id, symbol, close_time,
       max(close_time) OVER (PARTITION BY feed_id ORDER BY published_at, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       CASE WHEN close_time IS NULL THEN 'undated'
            WHEN close_time < high_mark - INTERVAL 1 HOUR THEN 'late'
            ELSE 'on_time' END AS route
FROM message_tickers
