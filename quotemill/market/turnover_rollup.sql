-- uses: dated_history
SELECT ['base', 'month', 'total'][1 + grouping(month_start) + grouping(base_asset)] AS grain,
       quote_asset, month_start, base_asset, sum(daily) AS turnover, count(*) AS symbol_days,
       count(DISTINCT symbol) AS symbols
FROM (
  SELECT symbol, date_trunc('month', close_date)::DATE AS month_start,
         last(quote_volume ORDER BY close_time, quote_volume) AS daily
  FROM dated_history
  WHERE quote_volume IS NOT NULL
  GROUP BY symbol, close_date)
JOIN trading_pairs USING (symbol)
GROUP BY quote_asset, ROLLUP (month_start, base_asset)
