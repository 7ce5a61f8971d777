-- The monthly files that each of two conversion runs is given, with their verdicts.
WITH versions AS (
    SELECT *, 1 AS run FROM raw_files
    UNION ALL BY NAME
    SELECT later.*, 2 AS run
    FROM relanded_files AS later LEFT JOIN raw_files AS earlier USING (feed_id, file_path)
    WHERE earlier.modified_at IS NULL OR later.modified_at > earlier.modified_at
),
payloads AS (
    SELECT *, replace(left(file_path, 7), '/', '-') AS period
    FROM versions
    WHERE regexp_full_match(file_path, '\d{4}/\d\d\.json')
)
SELECT * FROM {{shared/verdicts}}
