-- uses: message_tickers
SELECT policy, msg_offset,
       CASE WHEN in_outage AND policy = 'quarantine' THEN policy ELSE 'history' END AS stored_in,
       symbol, close_time, last_price
FROM (
  SELECT *, unnest(['skip', 'quarantine', 'fail']) AS policy,
         published_at >= TIMESTAMPTZ '2025-02-03 00:00:00+00'
           AND published_at < TIMESTAMPTZ '2025-02-10 00:00:00+00' AS in_outage
  FROM message_tickers)
WHERE NOT (in_outage AND policy = 'skip')
