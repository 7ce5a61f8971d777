WITH series AS (
    SELECT news_desk, month, count(*) AS article_count, avg(word_count) AS avg_word_count
    FROM {{shared/dated_desk_articles}}
    GROUP BY ALL
)
SELECT
    s.*,
    (sum(s.article_count) OVER (PARTITION BY s.news_desk))::BIGINT AS desk_total,
    s.article_count / sum(s.article_count) OVER (PARTITION BY s.month) AS month_share,
    s.article_count - coalesce(m.article_count, 0) AS change_month,
    s.article_count - coalesce(y.article_count, 0) AS change_year
FROM series AS s
LEFT JOIN series AS m ON m.news_desk = s.news_desk AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN series AS y ON y.news_desk = s.news_desk AND y.month = s.month - INTERVAL 12 MONTH
