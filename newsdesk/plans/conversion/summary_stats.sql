SELECT
    count(*) AS total_articles,
    avg(word_count) AS avg_words,
    median(word_count) AS median_words,
    max(word_count) AS max_words
FROM articles
