WITH tried AS {{shared/file_versions}}
SELECT
    own.feed_id, own.file_path, own.run AS failed_in_run, own.modified_at, own.defect AS reason,
    CASE
        WHEN other.run IS DISTINCT FROM 2 THEN 'open'
        WHEN other.defect IS NULL THEN 'resolved'
        ELSE 'superseded'
    END AS state,
    if(other.run = 1, other.n_docs, 0) AS stale_rows
FROM tried AS own
LEFT JOIN tried AS other
    ON (own.feed_id, own.period) = (other.feed_id, other.period) AND own.run != other.run
WHERE own.defect IS NOT NULL
