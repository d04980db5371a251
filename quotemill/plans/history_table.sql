SELECT *, coalesce(price_change > 0, false) AS trend FROM ticker_history
