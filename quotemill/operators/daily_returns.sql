-- uses: daily_closes
SELECT today.symbol, today.close_date,
       ln(today.close_price::DOUBLE / yesterday.close_price::DOUBLE) AS log_return
FROM daily_closes today
JOIN daily_closes yesterday
  ON yesterday.symbol = today.symbol AND yesterday.close_date + 1 = today.close_date
