-- uses: archived_tickers
SELECT * EXCLUDE (feed_id, ds, pos) FROM archived_tickers
