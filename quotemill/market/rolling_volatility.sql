-- uses: daily_returns
SELECT r.symbol, r.close_date, count(*) AS return_count,
       CASE WHEN count(*) >= 10 THEN stddev_samp(recent.log_return) * sqrt(365) END AS volatility
FROM daily_returns r
JOIN daily_returns recent
  ON recent.symbol = r.symbol AND recent.close_date BETWEEN r.close_date - 29 AND r.close_date
GROUP BY ALL
