-- uses: logged_outcomes
SELECT feed_id, publish_date, messages, delivered, lags[(delivered + 1) // 2] AS p50_ms,
       lags[(95 * delivered + 99) // 100] AS p95_ms, lags[delivered] AS max_ms
FROM (
  SELECT feed_id, (published_at AT TIME ZONE 'UTC')::DATE AS publish_date, count(*) AS messages,
         count(written_at) AS delivered,
         list_sort(list((epoch_us(written_at) - epoch_us(published_at)) // 1000),
                   'ASC', 'NULLS LAST') AS lags
  FROM ticker_messages JOIN logged_outcomes USING (msg_offset)
  GROUP BY ALL)
