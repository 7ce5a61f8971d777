SELECT news_desk, headline_main
FROM articles
WHERE news_desk IS NOT NULL AND headline_main IS NOT NULL
