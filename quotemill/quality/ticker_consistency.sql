SELECT close_date, rule_name, count(*) FILTER (holds) AS passed,
       count(*) FILTER (NOT holds) AS broken, count(*) FILTER (holds IS NULL) AS unchecked
FROM (
  SELECT (close_time AT TIME ZONE 'UTC')::DATE AS close_date,
         unnest(['change', 'range', 'book', 'sign', 'trades']) AS rule_name,
         unnest([
           price_change = last_price - open_price,
           CASE WHEN low_price + last_price + high_price IS NOT NULL
                THEN low_price <= last_price AND last_price <= high_price END,
           bid_price <= ask_price,
           last_price >= 0,
           CASE WHEN first_id IS NOT NULL AND last_id IS NOT NULL
                THEN count = 0 OR count = last_id::HUGEINT - first_id + 1 END
         ]) AS holds
  FROM ticker_history)
GROUP BY ALL
