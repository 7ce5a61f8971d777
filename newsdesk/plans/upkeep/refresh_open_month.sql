WITH possible AS (
    SELECT *, printf('%04d-%02d', year(utc), month(utc)) > period AS closed
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM {{shared/polled_answers}})
    WHERE archive_month BETWEEN 1 AND 12
),
latest AS (
    SELECT * FROM possible, (VALUES (1), (2)) AS runs (run)
    WHERE is_early OR run = 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, feed_id, period ORDER BY fetched_at DESC, delivery_id DESC
    )
),
landable AS (
    SELECT *, max(delivery_id) FILTER (run = 1) OVER (PARTITION BY feed_id, period) AS first_id
    FROM latest
    WHERE defect IS NULL
)
SELECT feed_id, period, delivery_id, n_docs AS doc_count, closed,
    CASE WHEN first_id IS NULL THEN 'added' WHEN first_id = delivery_id THEN 'kept'
        ELSE 'refreshed' END AS action
FROM landable
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed_id, period ORDER BY run = 1 AND closed DESC, run DESC
)
