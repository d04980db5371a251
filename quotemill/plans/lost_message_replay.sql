-- uses: message_tickers, logged_outcomes
SELECT msg_offset,
       CASE WHEN failed THEN 'failed' WHEN started THEN 'interrupted' ELSE 'never_read' END AS cause,
       t.* EXCLUDE (msg_offset, feed_id, published_at)
FROM message_tickers t JOIN logged_outcomes USING (msg_offset)
WHERE written_at IS NULL
