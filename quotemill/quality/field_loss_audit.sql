-- uses: message_texts, numeric_fields
WITH outcomes AS (
  SELECT (published_at AT TIME ZONE 'UTC')::DATE AS publish_date, field_name,
         replace(doc ->> field_name, ',', '') AS digits,
         CASE WHEN digits IS NULL THEN 'missing'
              WHEN is_decimal AND digits SIMILAR TO '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'
                THEN if(try_cast(digits AS DECIMAL(20, 8)) IS NULL, 'overflowed', 'typed')
              WHEN NOT is_decimal AND (doc -> field_name)::VARCHAR SIMILAR TO '-?\d+'
                THEN if(try_cast(digits AS BIGINT) IS NULL, 'overflowed', 'typed')
              ELSE 'unreadable' END AS outcome
  FROM message_texts, numeric_fields
  WHERE (doc ->> '$.symbol') IS NOT NULL
)
SELECT publish_date, field_name, count(*) FILTER (outcome = 'typed') AS typed,
       count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'overflowed') AS overflowed,
       count(*) FILTER (outcome = 'unreadable') AS unreadable
FROM outcomes
GROUP BY ALL
