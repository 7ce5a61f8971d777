WITH attempts AS (
    SELECT feed_id, period, delivery_id, if(delivery_id IS NULL, 'missing_file', defect) AS reason,
        coalesce(n_docs, 0) AS doc_count, if(reason IS NULL, 'success', 'failed') AS outcome
    FROM {{ingest/pending_periods}}
    LEFT JOIN {{shared/latest_answers}} USING (feed_id, period)
)
SELECT feed_id, period, coalesce(outcome, 'skipped') AS status, delivery_id, reason, doc_count
FROM {{ingest/month_spine}}
LEFT JOIN attempts USING (feed_id, period)
