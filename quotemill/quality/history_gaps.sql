-- uses: dated_history
SELECT symbol, close_date + 1 AS gap_start,
       lead(close_date) OVER (PARTITION BY symbol ORDER BY close_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS missing_days
FROM dated_history
QUALIFY missing_days > 0
