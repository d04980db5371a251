-- uses: archived_tickers
SELECT * FROM archived_tickers WHERE ds >= DATE '2025-01-27'
