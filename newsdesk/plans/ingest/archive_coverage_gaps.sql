WITH months AS (
    SELECT feed_id, period, body IS NULL AS is_gap,
        count(body) OVER (PARTITION BY feed_id ORDER BY period) AS covered_so_far
    FROM {{ingest/month_spine}}
    LEFT JOIN (SELECT * FROM {{shared/checked_files}} WHERE defect IS NULL) USING (feed_id, period)
)
SELECT feed_id, min(period) AS first_period, max(period) AS last_period, count(*) AS months
FROM months
WHERE is_gap
GROUP BY feed_id, covered_so_far
