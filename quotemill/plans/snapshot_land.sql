-- uses: archived_fetches
SELECT ds, object_key, count(*) AS feeds, count(*) FILTER (elements > 0) AS publishable,
       sum(strlen(payload))::BIGINT AS size_bytes
FROM archived_fetches
GROUP BY ALL
