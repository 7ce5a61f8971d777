SELECT
    news_desk,
    year(pub_time)::INTEGER AS pub_year,
    count(*) AS total_articles,
    avg(word_count) AS avg_words,
    quantile_cont(word_count, 0.5) AS median_words,
    quantile_cont(word_count, 0.9) AS p90_words,
    max(word_count) AS max_words
FROM {{shared/dated_desk_articles}}
GROUP BY ALL
