-- uses: message_tickers
WITH pauses AS (
  SELECT feed_id, published_at, msg_offset NOT IN (SELECT msg_offset FROM message_tickers) AS unfit,
         epoch_us(published_at)
           - epoch_us(lag(published_at) OVER (PARTITION BY feed_id ORDER BY published_at)) AS pause
  FROM ticker_messages
), numbered AS (
  SELECT *, count(*) FILTER (pause > 60000000) OVER (
           PARTITION BY feed_id ORDER BY published_at) AS burst
  FROM pauses
)
SELECT feed_id, min(published_at) AS burst_start, max(published_at) AS burst_end,
       count(*) AS messages, count(*) FILTER (unfit) AS rejected
FROM numbered
GROUP BY feed_id, burst
