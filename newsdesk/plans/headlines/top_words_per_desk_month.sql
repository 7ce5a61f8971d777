SELECT
    news_desk,
    month,
    (row_number() OVER (PARTITION BY news_desk, month ORDER BY count(*) DESC, word))::INTEGER
        AS rank,
    word,
    count(*) AS n
FROM (SELECT news_desk, month, unnest(words) AS word FROM {{shared/dated_desk_articles}})
GROUP BY news_desk, month, word
QUALIFY rank <= 5
