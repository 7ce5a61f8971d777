SELECT
    period,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind = 'VARCHAR' AND trim(cell, ' ') = '' OR kind = 'ARRAY' AND cell = '[]')
        AS blank_count,
    (n_rows - null_count - blank_count) / n_rows AS filled_share
FROM {{shared/article_cells}}
WHERE period IS NOT NULL
GROUP BY period, column_name
