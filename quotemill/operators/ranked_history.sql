-- Stored rows with a precedence that falls from the greatest row to the least.
SELECT *, row_number() OVER (ORDER BY
       close_time NULLS FIRST, last_id NULLS FIRST, price_change NULLS FIRST,
       price_change_percent NULLS FIRST, weighted_avg_price NULLS FIRST,
       prev_close_price NULLS FIRST, last_price NULLS FIRST, last_qty NULLS FIRST,
       bid_price NULLS FIRST, bid_qty NULLS FIRST, ask_price NULLS FIRST, ask_qty NULLS FIRST,
       open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST,
       volume NULLS FIRST, quote_volume NULLS FIRST, first_id NULLS FIRST, count NULLS FIRST) AS precedence
FROM ticker_history
