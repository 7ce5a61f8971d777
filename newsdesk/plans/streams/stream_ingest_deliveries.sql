SELECT
    feed_id,
    period,
    count(*) AS received,
    count(*) FILTER (NOT is_valid) AS rejected,
    if(bool_or(is_valid), 'success', 'failed') AS status,
    last(d.delivery_id ORDER BY fetched_at, d.delivery_id) FILTER (is_valid) AS delivery_id,
    coalesce(last(n_docs ORDER BY fetched_at, d.delivery_id) FILTER (is_valid), 0) AS doc_count
FROM (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AND defect IS NULL AS is_valid
    FROM {{shared/checked_deliveries}}
) AS d
GROUP BY feed_id, period
