-- uses: ranked_history
SELECT * EXCLUDE (precedence), count(*) OVER symbol_week AS stands_for
FROM ranked_history
WHERE close_time < TIMESTAMPTZ '2025-01-06 00:00:00+00'
WINDOW symbol_week AS (PARTITION BY symbol, date_trunc('week', close_time AT TIME ZONE 'UTC'))
QUALIFY precedence = max(precedence) OVER symbol_week
UNION ALL
SELECT *, 1
FROM ticker_history
WHERE close_time IS NULL OR close_time >= TIMESTAMPTZ '2025-01-06 00:00:00+00'
