SELECT
    feed_id,
    period,
    count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures,
    last(status ORDER BY logged_at, entry_id) AS latest_status,
    max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM ingest_log)
GROUP BY feed_id, period
