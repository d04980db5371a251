-- uses: daily_returns, pair_correlations
WITH RECURSIVE links AS (
  SELECT unnest([symbol_a, symbol_b]) AS member, unnest([symbol_b, symbol_a]) AS partner
  FROM pair_correlations
  WHERE correlation >= 0.8
), reached AS (
  SELECT symbol, symbol AS member FROM daily_returns GROUP BY symbol HAVING count(*) >= 30
  UNION
  SELECT symbol, partner FROM reached JOIN links USING (member)
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
