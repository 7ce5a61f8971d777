SELECT id, pub_date, news_desk, headline_main, word_count
FROM articles
WHERE lower(news_desk) IN {{shared/trend_desks}}
