SELECT news_desk, month, count(*) AS article_count, avg(word_count) AS avg_word_count
FROM {{shared/dated_desk_articles}}
GROUP BY ALL
