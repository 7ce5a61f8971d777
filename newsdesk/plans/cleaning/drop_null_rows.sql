SELECT *
FROM articles
WHERE COLUMNS(['id', 'pub_date', 'news_desk', 'headline_main', 'word_count']) IS NOT NULL
