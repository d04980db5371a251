-- uses: daily_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_days,
       corr(a.log_return, b.log_return) AS correlation
FROM daily_returns a JOIN daily_returns b ON a.close_date = b.close_date AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 30
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
