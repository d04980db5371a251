SELECT *, (close_time AT TIME ZONE 'UTC')::DATE AS close_date, count(*) AS copies
FROM ticker_history
GROUP BY ALL
