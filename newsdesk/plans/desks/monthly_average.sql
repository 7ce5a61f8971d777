SELECT news_desk, month, avg(word_count) AS avg_word_count
FROM {{shared/dated_desk_articles}}
WHERE word_count IS NOT NULL
GROUP BY ALL
