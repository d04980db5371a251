-- uses: dated_history
WITH prices AS (
  SELECT symbol, close_time, base_asset, quote_asset, max(last_price) AS last_price
  FROM dated_history JOIN trading_pairs USING (symbol)
  WHERE last_price > 0
  GROUP BY ALL
), rates AS (
  SELECT base_asset, quote_asset, close_time, max(last_price)::DOUBLE AS price
  FROM prices
  GROUP BY ALL
)
SELECT p.symbol, p.close_time, p.quote_asset, p.last_price,
       CASE WHEN p.quote_asset = 'VELD' THEN 1
            WHEN direct.close_time + INTERVAL 48 HOUR >= p.close_time THEN direct.price
            WHEN inverse.close_time + INTERVAL 48 HOUR >= p.close_time THEN 1 / inverse.price
       END AS rate,
       p.last_price * rate AS common_price
FROM prices p
ASOF LEFT JOIN (SELECT * FROM rates WHERE quote_asset = 'VELD') direct
  ON direct.base_asset = p.quote_asset AND p.close_time >= direct.close_time
ASOF LEFT JOIN (SELECT * FROM rates WHERE base_asset = 'VELD') inverse
  ON inverse.quote_asset = p.quote_asset AND p.close_time >= inverse.close_time
