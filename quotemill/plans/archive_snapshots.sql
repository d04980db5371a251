-- uses: archived_fetches
SELECT feed_id, ds, object_key, fetch_id, payload FROM archived_fetches
