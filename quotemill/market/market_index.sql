-- uses: dated_history
WITH days AS (
  SELECT symbol, close_date, last_price::DOUBLE AS price, quote_volume::DOUBLE AS weight
  FROM dated_history
  WHERE last_price > 0 AND quote_volume > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, close_date
                             ORDER BY close_time DESC, last_price DESC, quote_volume DESC) = 1
)
SELECT quote_asset, today.close_date, count(*) AS members,
       sum(today.price / yesterday.price * yesterday.weight) / sum(yesterday.weight) AS growth,
       100 * product(growth) OVER (PARTITION BY quote_asset ORDER BY today.close_date) AS index_level
FROM days today
JOIN days yesterday ON yesterday.symbol = today.symbol AND yesterday.close_date + 1 = today.close_date
JOIN trading_pairs p ON p.symbol = today.symbol
GROUP BY quote_asset, today.close_date
