-- Each message's text, and that text again as doc if it is valid JSON.
SELECT *, CASE WHEN json_valid(text) THEN text END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM ticker_messages)
