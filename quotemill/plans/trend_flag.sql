-- uses: typed_tickers
SELECT msg_offset, price_change, trend FROM typed_tickers WHERE msg_offset IS NOT NULL
