-- uses: ranked_history, message_tickers
WITH stored AS (
  SELECT * EXCLUDE (precedence), coalesce(price_change > 0, false) AS trend
  FROM ranked_history
  WHERE close_time IS NOT NULL
  QUALIFY precedence = max(precedence) OVER (PARTITION BY symbol, close_time)
), incoming AS (
  SELECT * EXCLUDE (msg_offset, feed_id, published_at)
  FROM message_tickers
  WHERE close_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY symbol, close_time ORDER BY published_at DESC, msg_offset DESC) = 1
)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN incoming USING (symbol, close_time)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (symbol, close_time)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN stored USING (symbol, close_time)
