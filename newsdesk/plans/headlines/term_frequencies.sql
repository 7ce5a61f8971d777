SELECT news_desk, word, count(*) AS n
FROM (SELECT news_desk, unnest(words) AS word FROM {{shared/parsed_articles}})
WHERE news_desk IS NOT NULL
GROUP BY ALL
