-- uses: message_texts
SELECT msg_offset, feed_id, published_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_symbol' END AS reason,
       value
FROM message_texts
WHERE (doc ->> '$.symbol') IS NULL
