-- uses: daily_turnovers
WITH preceded AS (
  SELECT *, list_sort(list(turnover) OVER (
           PARTITION BY symbol ORDER BY close_date
           RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS earlier
  FROM daily_turnovers
), compared AS (
  SELECT *, (earlier[(len(earlier) + 1) // 2] + earlier[len(earlier) // 2 + 1]) * 0.5 AS usual
  FROM preceded
  WHERE len(earlier) >= 10
)
SELECT symbol, close_date, turnover, usual::DOUBLE AS usual_turnover,
       turnover::DOUBLE / usual::DOUBLE AS ratio
FROM compared
WHERE turnover >= 5 * usual
