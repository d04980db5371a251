-- uses: dated_history
SELECT close_date, if(latest > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
          PARTITION BY close_date, side ORDER BY abs(latest) DESC, symbol))::INTEGER AS place,
       symbol, latest AS price_change_percent
FROM (
  SELECT symbol, close_date,
         last(price_change_percent ORDER BY close_time, price_change_percent) AS latest
  FROM dated_history
  WHERE price_change_percent IS NOT NULL
  GROUP BY ALL)
WHERE latest <> 0
QUALIFY place <= 10
