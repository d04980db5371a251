-- uses: dated_history
WITH surrounded AS (
  SELECT *, list_sort(list(last_price) OVER (
           PARTITION BY symbol ORDER BY close_time, last_price
           ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS others
  FROM (SELECT DISTINCT symbol, close_time, last_price FROM dated_history WHERE last_price > 0)
), compared AS (
  SELECT *, (others[(len(others) + 1) // 2] + others[len(others) // 2 + 1]) * 0.5 AS middle
  FROM surrounded
  WHERE len(others) >= 4
)
SELECT symbol, close_time, last_price, middle::DOUBLE AS neighbour_median,
       last_price::DOUBLE / middle::DOUBLE AS ratio
FROM compared
WHERE last_price > 3 * middle OR 3 * last_price < middle
