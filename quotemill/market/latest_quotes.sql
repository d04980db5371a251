-- uses: ranked_history
SELECT * EXCLUDE (precedence), coalesce(price_change > 0, false) AS trend
FROM ranked_history
QUALIFY precedence = max(precedence) OVER (PARTITION BY symbol)
