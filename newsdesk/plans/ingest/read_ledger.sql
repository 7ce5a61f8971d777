SELECT * FROM {{shared/manifest_entries}}
UNION ALL BY NAME
SELECT feed_id, stored_success AS successes, stored_failed AS failures
FROM {{ingest/manifest_counter_audit}}
