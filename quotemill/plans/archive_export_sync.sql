-- uses: archived_fetches
WITH exported AS (
  SELECT feed_id, ds, payload AS earlier
  FROM classified_fetches
  WHERE kind <> 'invalid' AND fetched_at < TIMESTAMPTZ '2025-02-12 08:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY feed_id, ds ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT feed_id, ds, feed_id || '/' || object_key AS object_path, strlen(payload) AS size_bytes,
       sha256(payload) AS checksum,
       CASE WHEN earlier IS NULL THEN 'created'
            WHEN earlier <> payload THEN 'replaced'
            ELSE 'kept' END AS action
FROM archived_fetches LEFT JOIN exported USING (feed_id, ds)
