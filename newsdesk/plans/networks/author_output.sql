WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS named,
        count(news_desk) OVER (PARTITION BY author, news_desk) AS for_desk
    FROM {{shared/article_authors}}
)
SELECT
    author,
    count(*) AS article_count,
    count(*) FILTER (named > 1) AS shared_count,
    avg(word_count) AS avg_word_count,
    first(news_desk ORDER BY for_desk DESC, news_desk) AS main_desk
FROM credits
GROUP BY author
