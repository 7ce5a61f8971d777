SELECT id, pub_time AS pub_date, news_desk, headline_main, word_count
FROM {{shared/parsed_articles}} AS a
WHERE a.pub_date IS NULL OR pub_time IS NOT NULL
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) = 1
