-- uses: flatten_ticker
SELECT msg_offset, symbol, priceChange AS price_change,
       priceChangePercent AS price_change_percent, weightedAvgPrice AS weighted_avg_price,
       prevClosePrice AS prev_close_price, lastPrice AS last_price, lastQty AS last_qty,
       bidPrice AS bid_price, bidQty AS bid_qty, askPrice AS ask_price, askQty AS ask_qty,
       openPrice AS open_price, highPrice AS high_price, lowPrice AS low_price, volume,
       quoteVolume AS quote_volume, openTime AS open_time, closeTime AS close_time,
       firstId AS first_id, lastId AS last_id, count
FROM flatten_ticker
