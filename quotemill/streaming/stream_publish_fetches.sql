-- uses: classified_fetches, archived_fetches
SELECT fetch_id, feed_id, ds,
       CASE WHEN kind = 'invalid' THEN 'refused'
            WHEN elements > 0 THEN 'published'
            ELSE 'archived_only' END AS outcome,
       coalesce(elements, 0) AS messages,
       fetch_id IN (SELECT fetch_id FROM archived_fetches) AS in_archive
FROM classified_fetches
