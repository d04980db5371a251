-- uses: flatten_ticker
SELECT * EXCLUDE (symbol) FROM flatten_ticker
