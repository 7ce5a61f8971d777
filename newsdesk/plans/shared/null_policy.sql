-- One row per step of the policy; `required` lists the columns that have cost rows so far.
WITH RECURSIVE patterns AS MATERIALIZED (
    SELECT null_columns, count(*) AS n FROM {{shared/null_columns}} GROUP BY null_columns
),
walk AS (
    SELECT 0 AS step, '' AS column_name, 0::BIGINT AS rows_before, 0::BIGINT AS null_count,
        '' AS action, []::VARCHAR[] AS required
    UNION ALL
    SELECT
        next_step,
        next_column,
        remaining,
        missing,
        CASE
            WHEN missing = 0 THEN 'keep'
            WHEN next_column IN ('id', 'pub_date', 'news_desk', 'headline_main', 'word_count')
                OR missing * 10 <= remaining THEN 'drop_rows'
            ELSE 'drop_column'
        END AS next_action,
        if(next_action = 'drop_rows', list_append(required, next_column), required)
    FROM (
        SELECT
            c.step AS next_step,
            c.column_name AS next_column,
            required,
            coalesce(sum(n), 0)::BIGINT AS remaining,
            coalesce(sum(n) FILTER (list_contains(null_columns, c.column_name)), 0)::BIGINT
                AS missing
        FROM walk
        JOIN {{shared/article_columns}} AS c ON c.step = walk.step + 1
        LEFT JOIN patterns ON NOT list_has_any(null_columns, required)
        GROUP BY ALL
    )
)
SELECT * FROM walk WHERE step > 0
