SELECT
    news_desk,
    month,
    count(*) FILTER (is_current) AS article_count,
    avg(word_count) FILTER (is_current) AS avg_word_count,
    article_count - count(*) FILTER (NOT is_refetched) AS count_change
FROM {{shared/refreshed_rows}}
WHERE news_desk IS NOT NULL AND month IS NOT NULL
GROUP BY news_desk, month
HAVING article_count > 0
