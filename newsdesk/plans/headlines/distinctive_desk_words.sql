WITH compared AS (
    SELECT
        *,
        (sum(n) OVER (PARTITION BY word) - n)::BIGINT AS n_other,
        sum(n) OVER (PARTITION BY news_desk) AS own_words,
        sum(n) OVER () AS all_words
    FROM {{headlines/term_frequencies}}
)
SELECT
    news_desk,
    (row_number() OVER (PARTITION BY news_desk ORDER BY n / (n_other + 1) DESC, word))::INTEGER
        AS rank,
    word,
    n,
    n_other,
    (n / own_words) / ((n_other + 1) / (all_words - own_words + 1)) AS lift
FROM compared
WHERE n >= 5
QUALIFY rank <= 10
