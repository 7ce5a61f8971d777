SELECT
    id,
    period,
    a.pub_date AS pub_date_text,
    pub_time AS pub_date,
    CASE
        WHEN a.pub_date IS NULL THEN 'missing'
        WHEN pub_time IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS outcome
FROM {{shared/parsed_articles}} AS a
