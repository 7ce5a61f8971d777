WITH calls AS (
    SELECT
        *,
        (archive_year, archive_month) AS asked,
        count(*) OVER (
            PARTITION BY feed_id ORDER BY epoch_us(fetched_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS calls_in_span
    FROM deliveries
)
SELECT
    feed_id,
    count(*) AS calls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
    count(*) FILTER (http_status = 429) AS throttled_calls,
    count(DISTINCT asked) AS months_asked,
    months_asked - count(DISTINCT asked) FILTER (http_status = 200) AS months_unanswered,
    max(calls_in_span) AS peak_calls,
    peak_calls > 5 AS over_limit
FROM calls
GROUP BY feed_id
