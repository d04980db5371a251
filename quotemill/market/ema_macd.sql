-- uses: numbered_closes
WITH RECURSIVE lines AS (
  SELECT symbol, close_date, number, close_price::DOUBLE AS ema_12, close_price::DOUBLE AS ema_26,
         0::DOUBLE AS macd_signal
  FROM numbered_closes
  WHERE number = 1
  UNION ALL
  SELECT c.symbol, c.close_date, c.number, ema_12 + 2 / 13 * (close_price - ema_12) AS fast,
         ema_26 + 2 / 27 * (close_price - ema_26) AS slow,
         macd_signal + 2 / 10 * (fast - slow - macd_signal)
  FROM lines l JOIN numbered_closes c ON c.symbol = l.symbol AND c.number = l.number + 1
)
SELECT symbol, close_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM lines
