SELECT *
FROM {{headlines/top_term_weights}}
SEMI JOIN {{headlines/groups_with_min_rows}} USING (news_desk)
QUALIFY count(DISTINCT news_desk) OVER () >= 3
    AND dense_rank() OVER (ORDER BY md5('42:' || news_desk)) <= 3
