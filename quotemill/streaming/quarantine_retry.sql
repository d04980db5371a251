-- uses: message_tickers
SELECT msg_offset, batch_no, batch_no IN (1, 2) AS retried,
       * EXCLUDE (msg_offset, batch_no, feed_id, published_at)
FROM (
  SELECT *, (published_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00')::INT
          + (published_at >= TIMESTAMPTZ '2025-02-06 00:00:00+00')::INT
          + (published_at >= TIMESTAMPTZ '2025-02-11 00:00:00+00')::INT AS batch_no
  FROM message_tickers)
