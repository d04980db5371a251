-- uses: ticker_etl
SELECT * FROM ticker_etl
