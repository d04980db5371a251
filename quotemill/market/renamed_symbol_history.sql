-- uses: dated_history
WITH RECURSIVE renames AS (
  SELECT symbol, replaced_by FROM trading_pairs WHERE replaced_by IS NOT NULL
), lineage AS (
  SELECT symbol, replaced_by AS final_symbol, 1 AS steps
  FROM renames
  WHERE replaced_by NOT IN (SELECT symbol FROM renames)
  UNION ALL
  SELECT r.symbol, final_symbol, steps + 1 FROM renames r JOIN lineage l ON r.replaced_by = l.symbol
)
SELECT coalesce(final_symbol, symbol) AS current_symbol, close_date, symbol AS traded_as,
       coalesce(steps, 0) AS renames, last_price AS close_price
FROM dated_history LEFT JOIN lineage USING (symbol)
WHERE last_price > 0
QUALIFY row_number() OVER (
  PARTITION BY current_symbol, close_date ORDER BY close_time DESC, last_price DESC, symbol) = 1
