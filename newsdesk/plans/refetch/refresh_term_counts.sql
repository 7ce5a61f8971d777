SELECT
    news_desk,
    word,
    count(*) FILTER (is_current) AS n,
    n - count(*) FILTER (NOT is_refetched) AS n_change
FROM (
    SELECT news_desk, is_current, is_refetched, unnest(words) AS word FROM {{shared/refreshed_rows}}
)
WHERE news_desk IS NOT NULL
GROUP BY news_desk, word
HAVING n > 0
