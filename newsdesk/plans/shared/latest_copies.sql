-- The latest copy of each id, within the stored and within the refetched articles.
SELECT *, count(*) OVER (PARTITION BY is_refetched, id) AS copies
FROM {{shared/parsed_rows}}
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY is_refetched, id
    ORDER BY pub_time DESC NULLS LAST, news_desk, headline_main, word_count,
        web_url NULLS FIRST, period
)
