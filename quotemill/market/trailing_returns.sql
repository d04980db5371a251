-- uses: daily_closes
SELECT c.*,
       (c.close_price - d.close_price)::DOUBLE / d.close_price::DOUBLE AS return_1d,
       (c.close_price - w.close_price)::DOUBLE / w.close_price::DOUBLE AS return_7d,
       (c.close_price - m.close_price)::DOUBLE / m.close_price::DOUBLE AS return_30d
FROM daily_closes c
ASOF LEFT JOIN daily_closes d ON c.symbol = d.symbol AND c.close_date - 1 >= d.close_date
ASOF LEFT JOIN daily_closes w ON c.symbol = w.symbol AND c.close_date - 7 >= w.close_date
ASOF LEFT JOIN daily_closes m ON c.symbol = m.symbol AND c.close_date - 30 >= m.close_date
