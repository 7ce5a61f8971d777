SELECT lower(a.news_desk) AS news_desk, month, avg(word_count) AS avg_word_count
FROM {{shared/dated_desk_articles}} AS a
WHERE word_count IS NOT NULL AND lower(a.news_desk) IN {{shared/trend_desks}}
GROUP BY ALL
