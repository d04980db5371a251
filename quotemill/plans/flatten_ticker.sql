-- uses: ticker_fields
SELECT * EXCLUDE (feed_id, published_at, fetch_id, ds, pos)
FROM ticker_fields
WHERE msg_offset IS NOT NULL
