-- Reads the enclosing statement's `stored`.
SELECT
    period,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ids,
    coalesce(sum(word_count), 0)::BIGINT AS total_words,
    count(language) AS n_languages
FROM stored
GROUP BY period
