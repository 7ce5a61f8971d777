WITH latest AS (
    SELECT *
    FROM {{shared/parsed_rows}}
    WHERE id IS NOT NULL AND period IN (SELECT period FROM refetched_articles)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_refetched, period, id
        ORDER BY pub_time DESC NULLS LAST, news_desk, headline_main, word_count
    )
)
SELECT
    period,
    id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'withdrawn' ELSE 'changed' END
        AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        if(a.pub_time IS DISTINCT FROM b.pub_time, 'pub_date', NULL),
        if(a.news_desk IS DISTINCT FROM b.news_desk, 'news_desk', NULL),
        if(a.headline_main IS DISTINCT FROM b.headline_main, 'headline_main', NULL),
        if(a.word_count IS DISTINCT FROM b.word_count, 'word_count', NULL)
    ) END AS changed_columns
FROM (SELECT * FROM latest WHERE NOT is_refetched) AS a
FULL JOIN (SELECT * FROM latest WHERE is_refetched) AS b USING (period, id)
WHERE changed_columns IS DISTINCT FROM ''
