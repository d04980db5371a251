-- uses: dated_history
WITH RECURSIVE priced AS (
  SELECT symbol, base_asset, quote_asset,
         last(last_price ORDER BY close_time, last_price)::DOUBLE AS price
  FROM dated_history JOIN trading_pairs USING (symbol)
  WHERE last_price > 0
  GROUP BY ALL
), links AS (
  SELECT symbol, base_asset AS asset, quote_asset AS neighbour, price AS rate FROM priced
  UNION ALL
  SELECT symbol, quote_asset, base_asset, 1 / price FROM priced
), routes(asset, hops, via_symbol, common_value) USING KEY (asset) AS (
  SELECT 'VELD', 0, NULL::VARCHAR, 1::DOUBLE
  UNION ALL
  SELECT l.asset, min(r.hops) + 1, min(l.symbol), arg_min(l.rate * r.common_value, l.symbol)
  FROM routes r JOIN links l ON l.neighbour = r.asset
  WHERE l.asset NOT IN (SELECT asset FROM recurring.routes)
  GROUP BY l.asset
)
SELECT *
FROM (SELECT base_asset AS asset FROM trading_pairs UNION SELECT quote_asset FROM trading_pairs)
LEFT JOIN routes USING (asset)
