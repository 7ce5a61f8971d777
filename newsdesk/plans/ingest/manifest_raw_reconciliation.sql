SELECT
    feed_id,
    period,
    status AS manifest_status,
    CASE
        WHEN body IS NULL THEN if(status = 'success', 'lost_file', NULL)
        WHEN defect IS NOT NULL THEN 'damaged_file'
        WHEN status IS DISTINCT FROM 'success' THEN 'unrecorded_file'
    END AS finding
FROM {{shared/manifest_entries}}
FULL JOIN {{shared/checked_files}} USING (feed_id, period)
WHERE finding IS NOT NULL
