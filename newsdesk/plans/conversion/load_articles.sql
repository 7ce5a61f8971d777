SELECT
    (SELECT count(DISTINCT period) FROM articles) AS periods,
    *,
    round_even(avg_words, 0)::BIGINT AS avg_rounded,
    round_even(median_words, 0)::BIGINT AS median_rounded
FROM {{conversion/summary_stats}}
