SELECT *
FROM {{shared/checked_deliveries}}
WHERE http_status = 200
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed_id, period ORDER BY fetched_at DESC, delivery_id DESC
)
