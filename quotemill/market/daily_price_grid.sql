-- uses: daily_closes
SELECT symbol, close_date + age AS grid_date, arg_min(close_price, age) AS price,
       min(age) AS age_days
FROM (
  SELECT *, max(close_date) OVER (PARTITION BY symbol) AS last_date,
         unnest(range(8))::INTEGER AS age
  FROM daily_closes)
WHERE close_date + age <= last_date
GROUP BY ALL
