-- uses: daily_closes
SELECT *, row_number() OVER by_date AS number,
       (close_price - lag(close_price) OVER by_date)::DOUBLE AS change
FROM daily_closes
WINDOW by_date AS (PARTITION BY symbol ORDER BY close_date)
