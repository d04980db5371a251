-- Each fetch with the JSON kind of its payload.
SELECT *,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(doc) IN ('ARRAY', 'OBJECT') THEN lower(json_type(doc))
            ELSE 'scalar' END AS kind,
       CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)::BIGINT END AS elements,
       ds::VARCHAR || '.json' AS object_key
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM snapshot_fetches)
