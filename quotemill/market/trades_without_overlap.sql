-- uses: dated_history
SELECT *, lag(close_date) OVER by_date AS previous_date,
       highest_id - lag(highest_id) OVER by_date AS new_trades
FROM (
  SELECT DISTINCT symbol, close_date,
         max(last_id) OVER (PARTITION BY symbol ORDER BY close_date) AS highest_id
  FROM dated_history
  WHERE last_id >= 0)
WINDOW by_date AS (PARTITION BY symbol ORDER BY close_date)
