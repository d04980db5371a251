-- uses: daily_changes
SELECT close_date, count(*) FILTER (price_change > 0) AS rising,
       count(*) FILTER (price_change < 0) AS falling, count(*) FILTER (price_change = 0) AS flat,
       count(*) FILTER (price_change IS NULL) AS unpriced, rising / count(*) AS rising_share,
       (sum(rising - falling) OVER (ORDER BY close_date))::BIGINT AS advance_decline
FROM daily_changes
GROUP BY close_date
