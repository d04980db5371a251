WITH lines AS (
  SELECT *, (feed_id, run_id, batch_id) AS batch,
         trim(regexp_extract(error_text, '^\s*([^\r\n]*)', 1)) AS first_line,
         bool_or(status = 'written') OVER (PARTITION BY feed_id, run_id, batch_id) AS written
  FROM batch_log
)
SELECT coalesce(regexp_replace(nullif(first_line, ''), '\d+', '#', 'g'), 'unknown') AS cause,
       count(DISTINCT batch) AS batches,
       count(DISTINCT batch) FILTER (NOT written) AS never_written,
       count(DISTINCT feed_id) AS feeds, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM lines
WHERE status = 'failed'
GROUP BY ALL
