SELECT
    month,
    tag_name,
    (row_number() OVER (PARTITION BY month, tag_name ORDER BY count(*) DESC, tag_value))::INTEGER
        AS rank,
    tag_value,
    count(*) AS article_count
FROM {{shared/article_tags}}
WHERE month IS NOT NULL
GROUP BY month, tag_name, tag_value
QUALIFY rank <= 10
