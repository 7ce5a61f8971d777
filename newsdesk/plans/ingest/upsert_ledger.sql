WITH increments AS (
    SELECT feed_id, successes, failures FROM {{shared/log_tallies}}
    UNION ALL
    SELECT feed_id, stored_success, stored_failed FROM {{ingest/manifest_counter_audit}}
),
counters AS (
    SELECT feed_id, coalesce(sum(successes), 0)::BIGINT AS success,
        coalesce(sum(failures), 0)::BIGINT AS failed
    FROM increments
    GROUP BY feed_id
),
listed AS (
    SELECT feed_id, map(list(period ORDER BY period), list(status ORDER BY period)) AS completed
    FROM {{ingest/manifest_upsert}}
    GROUP BY feed_id
)
SELECT
    feed_id,
    to_json({completed: coalesce(completed, map()), success: success, failed: failed})::VARCHAR
        AS body
FROM counters
LEFT JOIN listed USING (feed_id)
