-- Stored and refetched articles with their dates read and their headlines split into words.
WITH both_tables AS (
    SELECT *, false AS is_refetched FROM articles
    UNION ALL BY NAME
    SELECT *, true AS is_refetched FROM refetched_articles
),
parts AS (
    SELECT
        *,
        regexp_extract(
            pub_date,
            '^(\d{4}-\d\d-\d\d)(?:T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
                || '(?:Z|([+-])(\d\d):?(\d\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS iso,
        regexp_replace(lower(headline_main), '[^a-z\t-\r\x1c-\x1f\x{85}\p{Z}]', '', 'g')
            AS normalized,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM both_tables
)
SELECT
    * EXCLUDE (iso),
    TRY_CAST(iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00:00') AS TIMESTAMP)
        - to_hours(coalesce(TRY_CAST(iso.sign || iso.hours AS INTEGER), 0))
        - to_minutes(coalesce(TRY_CAST(iso.sign || iso.minutes AS INTEGER), 0)) AS pub_time,
    date_trunc('month', pub_time)::DATE AS month,
    regexp_extract_all(coalesce(normalized, ''), '[a-z]+') AS pieces,
    [w FOR w IN pieces IF length(w) >= 3 AND NOT list_contains(stop_list, w)] AS words
FROM parts
