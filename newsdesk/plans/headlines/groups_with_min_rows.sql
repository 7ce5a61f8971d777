SELECT news_desk, count(*) AS n_rows
FROM {{headlines/select_complete}}
GROUP BY news_desk
HAVING n_rows >= 1000
