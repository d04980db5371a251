-- uses: fetched_tickers, message_tickers
SELECT feed_id, symbol, close_time, count(fetch_id) AS fetched, count(msg_offset) AS published,
       CASE WHEN published = 0 THEN 'lost'
            WHEN fetched = 0 THEN 'unknown'
            WHEN published < fetched THEN 'short'
            ELSE 'repeated' END AS status
FROM (SELECT * FROM fetched_tickers UNION ALL BY NAME SELECT * FROM message_tickers)
GROUP BY feed_id, symbol, close_time
HAVING fetched <> published
