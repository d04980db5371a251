-- uses: message_texts, classified_fetches
-- The 21 fields of every message and of every element of a fetched array.
WITH records AS (
  SELECT msg_offset, feed_id, published_at, doc FROM message_texts
  UNION ALL BY NAME
  SELECT fetch_id, feed_id, ds, unnest(range(elements))::INTEGER AS pos,
         unnest(json_extract(doc, '$[*]'))::VARCHAR AS doc
  FROM classified_fetches
  WHERE kind = 'array'
), tokens AS (
  SELECT * EXCLUDE (doc), doc ->> '$.symbol' AS symbol,
         doc ->> '$.priceChange' AS priceChange,
         doc ->> '$.priceChangePercent' AS priceChangePercent,
         doc ->> '$.weightedAvgPrice' AS weightedAvgPrice,
         doc ->> '$.prevClosePrice' AS prevClosePrice, doc ->> '$.lastPrice' AS lastPrice,
         doc ->> '$.lastQty' AS lastQty, doc ->> '$.bidPrice' AS bidPrice,
         doc ->> '$.bidQty' AS bidQty, doc ->> '$.askPrice' AS askPrice,
         doc ->> '$.askQty' AS askQty, doc ->> '$.openPrice' AS openPrice,
         doc ->> '$.highPrice' AS highPrice, doc ->> '$.lowPrice' AS lowPrice,
         doc ->> '$.volume' AS volume, doc ->> '$.quoteVolume' AS quoteVolume,
         doc -> '$.openTime' AS openTime, doc -> '$.closeTime' AS closeTime,
         doc -> '$.firstId' AS firstId, doc -> '$.lastId' AS lastId, doc -> '$.count' AS count
  FROM records
)
SELECT msg_offset, feed_id, published_at, fetch_id, ds, pos, symbol,
       try_cast(replace(COLUMNS('.*(?:[pP]rice|Qty|[vV]olume).*'), ',', '') AS DECIMAL(20, 8)),
       try_cast(regexp_extract(COLUMNS('.*Time$|.*Id$|^count$')::VARCHAR, '^-?\d+$') AS BIGINT)
FROM tokens
