SELECT feed_id, count(*) FILTER (reason IS NULL) AS succeeded, count(reason) AS failed
FROM {{ingest/validate_payloads}}
GROUP BY feed_id
