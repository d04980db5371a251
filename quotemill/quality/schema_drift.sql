-- uses: message_texts, numeric_fields
WITH fields AS (
  SELECT feed_id, published_at, field.key AS field_name, field.type
  FROM (SELECT * FROM message_texts WHERE json_type(doc) = 'OBJECT'), json_each(doc) field
  QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_offset, field.key)
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       field_name IN (SELECT field_name FROM numeric_fields UNION SELECT 'symbol') AS in_schema,
       count(*) AS messages, count(DISTINCT feed_id) AS feeds,
       min(published_at) AS first_seen, max(published_at) AS last_seen
FROM fields
GROUP BY field_name, json_kind
