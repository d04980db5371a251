-- uses: typed_tickers
-- The envelope and history row of every accepted message.
SELECT * EXCLUDE (fetch_id, ds, pos)
FROM typed_tickers
WHERE msg_offset IS NOT NULL AND symbol IS NOT NULL
