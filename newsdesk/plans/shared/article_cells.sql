-- One row per article and column, with the cell as JSON.
SELECT period, column_name, json_type(cells, '$.' || column_name) AS kind,
    cells ->> ('$.' || column_name) AS cell
FROM {{shared/article_columns}}
LEFT JOIN (SELECT period, to_json(articles) AS cells FROM articles) ON true
