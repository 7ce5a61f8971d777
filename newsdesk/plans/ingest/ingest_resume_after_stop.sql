WITH first_answers AS (
    SELECT *
    FROM {{shared/checked_deliveries}}
    WHERE http_status = 200 AND fetched_at < TIMESTAMPTZ '2025-01-11 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, period ORDER BY fetched_at DESC, delivery_id DESC
    )
),
valid_answers AS (
    SELECT *, 1 AS landed_in_run FROM first_answers WHERE defect IS NULL
    UNION ALL
    SELECT *, 2 FROM {{shared/latest_answers}} WHERE defect IS NULL
)
SELECT feed_id, period, landed_in_run, delivery_id, n_docs AS doc_count
FROM valid_answers
QUALIFY landed_in_run = min(landed_in_run) OVER (PARTITION BY feed_id, period)
