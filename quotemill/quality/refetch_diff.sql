-- uses: classified_fetches, fetched_tickers
WITH reruns AS (
  SELECT fetch_id, feed_id, ds,
         lag(fetch_id) OVER (PARTITION BY feed_id, ds ORDER BY fetched_at, fetch_id) AS previous_id
  FROM classified_fetches
  WHERE kind = 'array'
  QUALIFY previous_id IS NOT NULL
), prices AS (
  SELECT fetch_id AS source_id, symbol, last(last_price ORDER BY pos) AS price
  FROM fetched_tickers
  GROUP BY ALL
)
SELECT fetch_id, symbol, feed_id, ds,
       CASE WHEN older.source_id IS NULL THEN 'added'
            WHEN newer.source_id IS NULL THEN 'removed'
            ELSE 'repriced' END AS change_kind,
       older.price AS old_price, newer.price AS new_price
FROM (SELECT * FROM reruns JOIN prices ON source_id = previous_id) older
FULL JOIN (SELECT * FROM reruns JOIN prices ON source_id = fetch_id) newer
  USING (fetch_id, symbol, feed_id, ds)
WHERE change_kind <> 'repriced' OR old_price IS DISTINCT FROM new_price
