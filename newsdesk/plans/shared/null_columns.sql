-- The articles, each with the names of the columns in which it is null.
-- Applied as a JSON merge patch, a row keeps only its other columns.
SELECT * EXCLUDE (cells, filled), [c FOR c IN json_keys(cells) IF c NOT IN filled] AS null_columns
FROM (
    SELECT *, to_json(articles) AS cells, json_keys(json_merge_patch('{}', cells)) AS filled
    FROM articles
)
