SELECT
    feed_id,
    period,
    listed.status AS previous_status,
    coalesce(latest_status, listed.status) AS status,
    coalesce(attempts, 0) AS attempts
FROM {{shared/manifest_entries}} AS listed
FULL JOIN {{shared/log_tallies}} USING (feed_id, period)
