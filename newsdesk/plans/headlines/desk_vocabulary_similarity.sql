WITH counts AS (
    SELECT *
    FROM {{headlines/term_frequencies}}
    SEMI JOIN {{headlines/groups_with_min_rows}} USING (news_desk)
),
norms AS (SELECT news_desk, sqrt(sum(n * n)) AS norm FROM counts GROUP BY news_desk)
SELECT
    a.news_desk AS desk_a,
    b.news_desk AS desk_b,
    count(y.n) AS shared_words,
    coalesce(sum(x.n * y.n), 0) / any_value(a.norm * b.norm) AS cosine
FROM norms AS a
JOIN norms AS b ON a.news_desk < b.news_desk
JOIN counts AS x ON x.news_desk = a.news_desk
LEFT JOIN counts AS y ON y.news_desk = b.news_desk AND y.word = x.word
GROUP BY ALL
