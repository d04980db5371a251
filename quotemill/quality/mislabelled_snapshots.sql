-- uses: archived_tickers
SELECT feed_id, ds, sum(votes)::BIGINT AS tickers, last(day ORDER BY votes, day) AS data_date,
       (data_date - ds)::INTEGER AS days_after, days_after NOT IN (0, 1) AS mislabelled
FROM (
  SELECT feed_id, ds, (close_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS votes
  FROM archived_tickers
  WHERE close_time IS NOT NULL
  GROUP BY ALL)
GROUP BY feed_id, ds
