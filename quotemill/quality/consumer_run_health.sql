WITH lines AS (
  SELECT *, list(status) OVER (PARTITION BY feed_id, run_id, batch_id) AS statuses FROM batch_log
), runs AS (
  SELECT feed_id, run_id, min(logged_at) AS first_logged, max(logged_at) AS last_logged,
         count(DISTINCT batch_id) FILTER (status = 'written') AS written,
         count(DISTINCT batch_id) FILTER (status = 'failed' AND 'written' NOT IN statuses) AS failed,
         count(DISTINCT batch_id) - written - failed AS unfinished
  FROM lines
  GROUP BY feed_id, run_id
)
SELECT *, (
  SELECT min(greatest(epoch_us(run.first_logged) - epoch_us(earlier.last_logged), 0)) / 1e6
  FROM runs earlier
  WHERE earlier.feed_id = run.feed_id
    AND (earlier.first_logged, earlier.run_id) < (run.first_logged, run.run_id)
) AS silent_seconds
FROM runs run
