WITH tags AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag_name, tag_value) AS uses FROM {{shared/article_tags}}
),
pairs AS (
    SELECT a.tag_name AS name_a, a.tag_value AS value_a,
        b.tag_name AS name_b, b.tag_value AS value_b,
        count(*) AS together, a.uses AS count_a, b.uses AS count_b
    FROM tags AS a
    JOIN tags AS b ON a.row_id = b.row_id AND (a.tag_name, a.tag_value) < (b.tag_name, b.tag_value)
    GROUP BY ALL
)
SELECT *, together / (count_a + count_b - together) AS jaccard FROM pairs WHERE together >= 3
