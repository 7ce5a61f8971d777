WITH counted AS (SELECT id, count(*) OVER (PARTITION BY id) AS copies FROM articles)
SELECT
    count(*) AS rows_before,
    {{cleaning/duplicate_key_count}} AS repeated_ids,
    count(DISTINCT id) + count(*) FILTER (id IS NULL) AS rows_after,
    rows_before - rows_after AS rows_removed,
    count(*) FILTER (id IS NULL OR copies = 1) AS rows_after_purge
FROM counted
