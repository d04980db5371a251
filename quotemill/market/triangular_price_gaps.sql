-- uses: dated_history
WITH hourly AS (
  SELECT symbol, base_asset, quote_asset,
         time_bucket(INTERVAL 1 HOUR, close_time, 'UTC') AS hour_start,
         last(last_price ORDER BY close_time, last_price) AS price
  FROM dated_history JOIN trading_pairs USING (symbol)
  WHERE last_price > 0 AND base_asset <> quote_asset
  GROUP BY ALL
)
SELECT ac.symbol AS direct_symbol, ab.symbol AS first_leg, bc.symbol AS second_leg, ac.hour_start,
       ac.price AS direct_price, ab.price::DOUBLE * bc.price::DOUBLE AS implied_price,
       implied_price / ac.price AS ratio
FROM hourly ac
JOIN hourly ab ON ab.hour_start = ac.hour_start AND ab.base_asset = ac.base_asset
JOIN hourly bc ON bc.hour_start = ac.hour_start
              AND bc.base_asset = ab.quote_asset AND bc.quote_asset = ac.quote_asset
