WITH repeats AS (
    SELECT id, period, to_json(struct_pack(*COLUMNS(* EXCLUDE (period)))) AS cells
    FROM articles
    WHERE id IN (SELECT id FROM articles GROUP BY id HAVING count(*) > 1)
),
differences AS (
    SELECT id, step, column_name
    FROM repeats, {{shared/article_columns}}
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(json_extract(cells, '$.' || column_name), 'null')) > 1
)
SELECT
    id,
    count(*) AS copies,
    count(DISTINCT period) AS periods,
    count(DISTINCT cells) AS versions,
    (
        SELECT coalesce(string_agg(column_name, ',' ORDER BY step), '')
        FROM differences
        WHERE differences.id = repeats.id
    ) AS differing_columns
FROM repeats
GROUP BY id
