-- uses: ticker_fields, typed_tickers
SELECT msg_offset, closeTime AS close_ms, close_time
FROM ticker_fields JOIN typed_tickers USING (msg_offset)
