-- uses: daily_closes
WITH sums AS (
  SELECT symbol, close_date, sum(close_price) OVER (by_date ROWS 4 PRECEDING) AS short_sum,
         sum(close_price) OVER (by_date ROWS 19 PRECEDING) AS long_sum
  FROM daily_closes
  WINDOW by_date AS (PARTITION BY symbol ORDER BY close_date)
  QUALIFY row_number() OVER by_date >= 20
)
SELECT symbol, close_date, if(4 * short_sum > long_sum, 'up', 'down') AS direction,
       short_sum::DOUBLE / 5 AS short_mean, long_sum::DOUBLE / 20 AS long_mean
FROM sums
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY close_date)
