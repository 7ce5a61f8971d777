WITH outcomes AS {{conversion/convert_archive}}
SELECT
    (SELECT count(*) FROM outcomes WHERE status = 'success') AS files_converted,
    (SELECT count(*) FROM outcomes WHERE status = 'failed') AS files_failed,
    count(*) AS total_articles,
    round_even(avg(word_count), 0)::BIGINT AS avg_words,
    round_even(median(word_count), 0)::BIGINT AS median_words,
    max(word_count) AS max_words
FROM {{conversion/flatten_articles}}
