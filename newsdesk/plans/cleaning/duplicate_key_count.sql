SELECT count(*) AS repeated_keys FROM (SELECT id FROM articles GROUP BY id HAVING count(*) > 1)
