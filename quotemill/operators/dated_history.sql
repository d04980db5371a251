SELECT *, (close_time AT TIME ZONE 'UTC')::DATE AS close_date
FROM ticker_history
WHERE close_time IS NOT NULL
