-- uses: ticker_fields
SELECT msg_offset, feed_id, published_at, fetch_id, ds, pos, symbol,
       priceChange AS price_change, priceChangePercent AS price_change_percent,
       weightedAvgPrice AS weighted_avg_price, prevClosePrice AS prev_close_price,
       lastPrice AS last_price, lastQty AS last_qty, bidPrice AS bid_price, bidQty AS bid_qty,
       askPrice AS ask_price, askQty AS ask_qty, openPrice AS open_price,
       highPrice AS high_price, lowPrice AS low_price, volume, quoteVolume AS quote_volume,
       CASE WHEN closeTime // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamptz(closeTime // 1000 * 1000000) END AS close_time,
       firstId AS first_id, lastId AS last_id, count, coalesce(priceChange > 0, false) AS trend
FROM ticker_fields
