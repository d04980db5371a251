-- uses: dated_history
SELECT symbol, grain, date_trunc(grain, close_date)::DATE AS period_start,
       first(last_price ORDER BY close_time, last_price) AS candle_open,
       max(last_price) AS candle_high, min(last_price) AS candle_low,
       last(last_price ORDER BY close_time, last_price) AS candle_close, count(*) AS observations
FROM (
  SELECT DISTINCT symbol, close_time, close_date, last_price,
         unnest(['day', 'week', 'month']) AS grain
  FROM dated_history
  WHERE last_price > 0)
GROUP BY ALL
