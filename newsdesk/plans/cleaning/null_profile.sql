SELECT
    column_name,
    count(*) FILTER (kind = 'NULL') AS null_count,
    null_count / nullif(count(period), 0) AS null_share,
    null_count * 10 > count(period) AS too_sparse,
    (sum(null_count) OVER ())::BIGINT AS total_null_cells
FROM {{shared/article_cells}}
GROUP BY column_name
