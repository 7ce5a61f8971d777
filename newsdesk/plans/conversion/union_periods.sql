WITH stored AS (SELECT * FROM articles UNION ALL BY NAME SELECT * FROM refetched_articles)
SELECT * FROM {{shared/inventory}}
