WITH counts AS (
    SELECT first_word, second_word, count(*) AS n
    FROM (
        SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
        FROM {{shared/parsed_articles}}
    )
    WHERE second_word IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    ln(
        n * sum(n) OVER ()
        / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word))
    ) AS pmi
FROM counts
QUALIFY n >= 5
