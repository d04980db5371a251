-- uses: message_tickers
SELECT feed_id, time_bucket(INTERVAL 6 HOUR, published_at, 'UTC') - to_hours(back) AS window_start,
       count(*) AS tickers, count(*) FILTER (trend) AS rising, avg(trend::INTEGER) AS rising_share
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM message_tickers)
GROUP BY ALL
