WITH stored AS (SELECT * FROM {{shared/refreshed_rows}} WHERE is_current)
SELECT
    period,
    CASE
        WHEN period NOT IN (SELECT period FROM refetched_articles) THEN 'untouched'
        WHEN period IN (SELECT period FROM articles) THEN 'replaced'
        ELSE 'added'
    END AS action,
    n_rows,
    n_ids,
    total_words
FROM {{shared/inventory}}
