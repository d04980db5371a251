-- uses: message_tickers
SELECT row_number() OVER (ORDER BY min(m.published_at)) - 1 AS batch_id, count(*) AS messages,
       count(*) FILTER (symbol IS NULL) AS rows_rejected
FROM ticker_messages m LEFT JOIN message_tickers USING (msg_offset)
GROUP BY date_trunc('week', m.published_at AT TIME ZONE 'UTC')
