-- uses: classified_fetches, archived_fetches
WITH expected AS (
  SELECT feed_id, unnest(generate_series(
           DATE '2025-01-27', (SELECT max(ds) FROM snapshot_fetches), INTERVAL 1 DAY))::DATE AS ds
  FROM (SELECT DISTINCT feed_id FROM snapshot_fetches)
), tried AS (
  SELECT feed_id, ds, count(*) AS attempts, bool_or(elements > 0) AS recoverable
  FROM classified_fetches
  GROUP BY ALL
)
SELECT feed_id, ds,
       CASE WHEN attempts IS NULL THEN 'not_fetched'
            WHEN kind IS NULL THEN 'no_valid_response'
            WHEN kind <> 'array' THEN 'not_array'
            ELSE 'empty_array' END AS reason,
       coalesce(attempts, 0) AS attempts, coalesce(recoverable, false) AS recoverable
FROM expected LEFT JOIN tried USING (feed_id, ds) LEFT JOIN archived_fetches USING (feed_id, ds)
WHERE coalesce(elements, 0) = 0
