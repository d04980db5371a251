-- uses: fetched_tickers, archived_fetches
SELECT * EXCLUDE (fetch_id) FROM fetched_tickers SEMI JOIN archived_fetches USING (fetch_id)
