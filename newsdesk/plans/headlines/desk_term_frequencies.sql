WITH containing AS (
    SELECT news_desk, word, count(*) AS headlines
    FROM (SELECT news_desk, unnest(list_distinct(words)) AS word FROM {{shared/parsed_articles}})
    GROUP BY ALL
)
SELECT news_desk, word, n, headlines, n / sum(n) OVER (PARTITION BY news_desk) AS share
FROM {{headlines/term_frequencies}}
JOIN containing USING (news_desk, word)
