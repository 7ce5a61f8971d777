WITH stored AS (SELECT * FROM articles)
SELECT * FROM {{shared/inventory}}
