-- uses: typed_tickers
-- The origin and history row of every accepted element of a fetched array.
SELECT * EXCLUDE (msg_offset, published_at)
FROM typed_tickers
WHERE fetch_id IS NOT NULL AND symbol IS NOT NULL
