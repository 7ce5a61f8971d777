WITH counts AS (
    SELECT month, word, count(*) AS n
    FROM (SELECT month, unnest(words) AS word FROM {{shared/parsed_articles}})
    WHERE month IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT c.*, coalesce(b.n, 0) AS n_before, (c.n + 1) / (n_before + 1) AS rise
    FROM counts AS c
    LEFT JOIN counts AS b ON b.word = c.word AND b.month = c.month - INTERVAL 1 MONTH
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY rise DESC, word))::INTEGER AS rank,
    word, n, n_before, rise
FROM compared
WHERE n >= 3 AND n > n_before
QUALIFY rank <= 10
