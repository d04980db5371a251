SELECT fetch_id, feed_id, ds, strftime(ds, '%Y-%m-%d.json') AS object_key FROM snapshot_fetches
