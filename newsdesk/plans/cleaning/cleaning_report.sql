WITH complete AS {{shared/complete_articles}},
parsed AS (WITH articles AS (SELECT * FROM complete) SELECT * FROM {{shared/parsed_articles}}),
copies AS (SELECT count(*) AS n FROM parsed WHERE pub_time IS NOT NULL GROUP BY id)
SELECT
    {{cleaning/total_null_cells}} AS null_cells_before,
    0::BIGINT AS null_cells_after,
    (SELECT count(*) FROM parsed WHERE pub_time IS NULL) AS unreadable_dates,
    count(*) FILTER (n > 1) AS repeated_ids,
    coalesce(sum(n), 0)::BIGINT AS rows_before,
    count(*) AS rows_after,
    rows_before - rows_after AS rows_removed
FROM copies
