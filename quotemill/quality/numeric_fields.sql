SELECT unnest(['priceChange', 'priceChangePercent', 'weightedAvgPrice', 'prevClosePrice',
               'lastPrice', 'lastQty', 'bidPrice', 'bidQty', 'askPrice', 'askQty', 'openPrice',
               'highPrice', 'lowPrice', 'volume', 'quoteVolume']) AS field_name, true AS is_decimal
UNION ALL
SELECT unnest(['openTime', 'closeTime', 'firstId', 'lastId', 'count']), false
