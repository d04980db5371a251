-- uses: daily_returns
SELECT r.symbol, count(*) AS shared_days,
       CASE WHEN count(DISTINCT b.log_return) > 1
            THEN covar_samp(r.log_return, b.log_return) / var_samp(b.log_return) END AS beta,
       CASE WHEN count(DISTINCT b.log_return) > 1 AND count(DISTINCT r.log_return) > 1
            THEN corr(r.log_return, b.log_return) END AS correlation
FROM daily_returns r JOIN daily_returns b ON b.close_date = r.close_date AND b.symbol = 'ORUXVELD'
GROUP BY r.symbol
HAVING count(*) >= 20
