-- uses: daily_changes
WITH marked AS (
  SELECT *, lag(trend) OVER by_date <> trend OR lag(close_date) OVER by_date + 1 < close_date AS breaks
  FROM daily_changes
  WINDOW by_date AS (PARTITION BY symbol ORDER BY close_date)
)
SELECT symbol, min(close_date) AS start_date, max(close_date) AS end_date, trend,
       count(*)::INTEGER AS streak_days
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY symbol ORDER BY close_date) AS streak
      FROM marked)
GROUP BY symbol, streak, trend
