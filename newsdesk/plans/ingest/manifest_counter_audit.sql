WITH listed AS (
    SELECT
        feed_id,
        count(*) FILTER (status = 'success') AS successes,
        count(*) FILTER (status = 'failed') AS failures
    FROM {{shared/manifest_entries}}
    GROUP BY feed_id
)
SELECT
    feed_id,
    json_type(manifest) IS NOT DISTINCT FROM 'OBJECT' AS readable,
    if(json_type(manifest, '$.success') LIKE '%BIGINT', manifest ->> '$.success', NULL)::BIGINT
        AS stored_success,
    if(json_type(manifest, '$.failed') LIKE '%BIGINT', manifest ->> '$.failed', NULL)::BIGINT
        AS stored_failed,
    coalesce(successes, 0) AS listed_success,
    coalesce(failures, 0) AS listed_failed,
    coalesce(stored_success = listed_success AND stored_failed = listed_failed, false) AS consistent
FROM (SELECT feed_id, if(json_valid(body), body, NULL) AS manifest FROM manifests)
LEFT JOIN listed USING (feed_id)
