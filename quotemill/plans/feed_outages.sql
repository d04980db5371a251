-- uses: backfill_missing_dates
WITH marked AS (
  SELECT *, ds - lag(ds) OVER (PARTITION BY feed_id ORDER BY ds) IS DISTINCT FROM 1 AS opens
  FROM backfill_missing_dates
), dated AS (
  SELECT *, max(ds) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY ds) AS first_ds FROM marked
)
SELECT feed_id, first_ds, max(ds) AS last_ds, count(*) AS days, sum(attempts)::BIGINT AS attempts,
       count(*) FILTER (recoverable) AS recoverable_days
FROM dated
GROUP BY feed_id, first_ds
