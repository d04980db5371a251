-- uses: archived_fetches
SELECT feed_id, ds, elements AS messages FROM archived_fetches WHERE elements > 0
