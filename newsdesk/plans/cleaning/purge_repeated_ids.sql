SELECT id, pub_date, news_desk, headline_main, word_count, period
FROM articles
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) = 1
