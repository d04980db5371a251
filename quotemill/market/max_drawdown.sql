-- uses: daily_closes
WITH troughs AS (
  SELECT symbol, close_date AS trough_date, peak, (peak - close_price)::DOUBLE / peak AS fall
  FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY close_date) AS peak
        FROM daily_closes)
  WHERE close_price < peak
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(fall, 14) DESC, close_date) = 1
)
SELECT symbol, coalesce(fall, 0) AS drawdown,
       min(close_date) FILTER (close_price = peak) AS peak_date, trough_date,
       min(close_date) FILTER (close_date > trough_date AND close_price >= peak) AS recovery_date
FROM daily_closes LEFT JOIN troughs USING (symbol)
GROUP BY symbol, fall, trough_date
