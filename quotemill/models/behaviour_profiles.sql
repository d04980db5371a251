-- uses: daily_returns
SELECT symbol, median(log_return) AS median_return, median(abs(log_return)) AS median_move,
       avg((log_return > 0)::INTEGER) AS up_share
FROM daily_returns
GROUP BY symbol
HAVING count(*) >= 20
