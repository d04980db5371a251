-- What the batch log says about each message.
SELECT m.msg_offset, min(logged_at) FILTER (status = 'written') AS written_at,
       bool_or(status = 'failed') AS failed, bool_or(status = 'started') AS started
FROM ticker_messages m
LEFT JOIN batch_log b
  ON b.feed_id = m.feed_id AND m.msg_offset BETWEEN b.first_offset AND b.last_offset
GROUP BY ALL
