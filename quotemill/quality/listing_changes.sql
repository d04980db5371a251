-- uses: archived_tickers
WITH steps AS (
  SELECT feed_id, ds, lag(ds) OVER (PARTITION BY feed_id ORDER BY ds) AS previous_ds
  FROM (SELECT DISTINCT feed_id, ds FROM archived_tickers)
  QUALIFY previous_ds IS NOT NULL
), newer AS (
  SELECT feed_id, ds, symbol, previous_ds FROM steps JOIN archived_tickers USING (feed_id, ds)
), older AS (
  SELECT s.feed_id, s.ds, symbol, previous_ds
  FROM steps s JOIN archived_tickers t ON t.feed_id = s.feed_id AND t.ds = s.previous_ds
)
SELECT *, 'listed' AS change_kind FROM (SELECT * FROM newer EXCEPT SELECT * FROM older)
UNION ALL
SELECT *, 'delisted' FROM (SELECT * FROM older EXCEPT SELECT * FROM newer)
