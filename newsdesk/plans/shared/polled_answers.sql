WITH deliveries AS (SELECT * FROM polled_deliveries)
SELECT *, fetched_at < TIMESTAMPTZ '2024-12-20 00:00:00+00' AS is_early
FROM {{shared/checked_deliveries}}
WHERE http_status = 200
