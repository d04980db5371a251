-- uses: dated_history
SELECT symbol, date_trunc('month', close_date)::DATE AS month_start, count(*) AS quotes,
       quantile_cont(bps, 0.5) AS median_bps, quantile_cont(bps, 0.95) AS p95_bps,
       max(bps) AS max_bps
FROM (
  SELECT DISTINCT symbol, close_time, close_date, bid_price, ask_price,
         20000 * (ask_price - bid_price)::DOUBLE / (ask_price + bid_price)::DOUBLE AS bps
  FROM dated_history
  WHERE bid_price > 0 AND bid_price <= ask_price)
GROUP BY ALL
