WITH recorded AS (SELECT * FROM {{shared/manifest_entries}} WHERE status = 'success'),
spares AS (
    SELECT feed_id, period, delivery_id, n_docs
    FROM {{shared/checked_deliveries}}
    WHERE http_status = 200 AND defect IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, period ORDER BY fetched_at DESC, delivery_id DESC
    )
)
SELECT
    feed_id,
    period,
    CASE
        WHEN files.n_docs > 0 THEN if(recorded.status IS NULL, 'adopted', 'kept')
        ELSE if(spares.delivery_id IS NULL, 'requeued', 'restored')
    END AS action,
    if(action = 'requeued', 'failed', 'success') AS status,
    if(action = 'restored', spares.delivery_id, NULL) AS delivery_id,
    coalesce(nullif(files.n_docs, 0), spares.n_docs, 0) AS doc_count
FROM {{shared/checked_files}} AS files
FULL JOIN recorded USING (feed_id, period)
LEFT JOIN spares USING (feed_id, period)
