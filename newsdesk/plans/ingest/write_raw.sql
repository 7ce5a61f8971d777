SELECT feed_id, period, delivery_id, md5(body) AS body_md5
FROM {{shared/latest_answers}}
WHERE defect IS NULL
