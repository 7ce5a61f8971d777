SELECT count(*) AS total_null_cells FROM {{shared/article_cells}} WHERE kind = 'NULL'
