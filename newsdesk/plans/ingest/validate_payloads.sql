SELECT delivery_id, feed_id, period, if(cause IS NULL, 'success', 'failed') AS status,
    cause AS reason, if(cause IS NULL, n_docs, 0) AS doc_count
FROM (
    SELECT *, if(http_status = 200, defect, 'http_error') AS cause
    FROM {{shared/checked_deliveries}}
)
