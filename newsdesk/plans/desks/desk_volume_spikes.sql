WITH daily AS (
    SELECT news_desk, pub_time::DATE AS pub_day, count(*) AS article_count
    FROM {{shared/dated_desk_articles}}
    GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.article_count), 0) / 28 AS baseline
FROM daily AS d
LEFT JOIN daily AS b ON b.news_desk = d.news_desk AND d.pub_day - b.pub_day BETWEEN 1 AND 28
WHERE d.pub_day >= (SELECT min(pub_day) + 28 FROM daily WHERE news_desk = d.news_desk)
GROUP BY ALL
HAVING d.article_count >= 3 AND d.article_count * 28 >= 3 * coalesce(sum(b.article_count), 0)
