-- The delivered documents stand in for the articles table in the cleaning statement.
WITH nested AS (SELECT period, unnest(docs) AS doc FROM {{shared/latest_answers}}),
articles AS {{shared/flat_documents}}
SELECT news_desk, date_trunc('month', pub_date)::DATE AS month, count(*) AS article_count,
    avg(word_count) AS avg_word_count
FROM {{cleaning/clean_articles}}
GROUP BY ALL
