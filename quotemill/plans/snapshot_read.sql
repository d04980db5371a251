-- uses: archived_fetches
SELECT feed_id, ds, object_key, payload FROM archived_fetches WHERE ds = DATE '2025-01-27'
