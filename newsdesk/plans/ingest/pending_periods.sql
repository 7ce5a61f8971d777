SELECT feed_id, period, status IS NOT DISTINCT FROM 'failed' AS is_retry
FROM {{ingest/month_spine}}
LEFT JOIN {{shared/manifest_entries}} USING (feed_id, period)
WHERE status IS DISTINCT FROM 'success'
