-- uses: message_tickers
WITH used AS (SELECT * FROM message_tickers JOIN trading_pairs USING (symbol) WHERE last_price > 0)
SELECT m.msg_offset, m.symbol, m.quote_asset, m.last_price, r.msg_offset AS rate_offset,
       r.last_price AS rate, m.last_price::DOUBLE * r.last_price::DOUBLE AS common_price
FROM used m
LEFT JOIN used r
  ON r.feed_id = m.feed_id AND r.base_asset = m.quote_asset AND r.quote_asset = 'VELD'
 AND abs(epoch_us(r.published_at) - epoch_us(m.published_at)) <= 60000000
WHERE m.quote_asset <> 'VELD'
QUALIFY row_number() OVER (
  PARTITION BY m.msg_offset
  ORDER BY abs(epoch_us(r.published_at) - epoch_us(m.published_at)), r.msg_offset) = 1
