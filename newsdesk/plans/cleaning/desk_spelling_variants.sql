WITH spellings AS (
    SELECT news_desk, trim(lower(news_desk), ' ') AS desk_key, count(*) AS article_count
    FROM articles
    WHERE news_desk IS NOT NULL
    GROUP BY news_desk
)
SELECT
    *,
    first(news_desk) OVER (PARTITION BY desk_key ORDER BY article_count DESC, news_desk)
        AS main_spelling,
    (sum(article_count) OVER (PARTITION BY desk_key))::BIGINT AS key_count
FROM spellings
