-- uses: classified_fetches
SELECT *
FROM classified_fetches
WHERE kind <> 'invalid'
QUALIFY row_number() OVER (PARTITION BY feed_id, ds ORDER BY fetched_at DESC, fetch_id DESC) = 1
