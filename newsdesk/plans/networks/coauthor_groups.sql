WITH credits AS MATERIALIZED {{shared/article_authors}},
links AS MATERIALIZED (
    SELECT DISTINCT x.author AS a, y.author AS b FROM credits AS x JOIN credits AS y USING (row_id)
)
SELECT node AS author, count(*) - 1 AS coauthors, group_id, group_size
FROM {{shared/components}}
JOIN links ON a = node
GROUP BY ALL
