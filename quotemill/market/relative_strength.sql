-- uses: numbered_closes
WITH RECURSIVE means AS (
  SELECT symbol, max(close_date) AS close_date, max(number) AS number,
         avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
  FROM numbered_closes
  WHERE number BETWEEN 2 AND 15
  GROUP BY symbol
  HAVING count(*) = 14
  UNION ALL
  SELECT c.symbol, c.close_date, c.number, (13 * gain + greatest(change, 0)) / 14,
         (13 * loss + greatest(-change, 0)) / 14
  FROM means m JOIN numbered_closes c ON c.symbol = m.symbol AND c.number = m.number + 1
)
SELECT symbol, close_date, 100 * gain / nullif(gain + loss, 0) AS rsi FROM means
