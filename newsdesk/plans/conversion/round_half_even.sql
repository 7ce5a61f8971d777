SELECT
    period,
    round_even(avg(word_count), 0)::BIGINT AS avg_words,
    round_even(median(word_count), 0)::BIGINT AS median_words
FROM articles
GROUP BY period
