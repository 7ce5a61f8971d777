SELECT
    *,
    (row_number() OVER (PARTITION BY news_desk ORDER BY n DESC, word))::INTEGER AS rank,
    n / max(n) OVER (PARTITION BY news_desk) AS weight
FROM {{headlines/term_frequencies}}
QUALIFY rank <= 60
