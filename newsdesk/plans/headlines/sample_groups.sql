SELECT news_desk
FROM {{headlines/groups_with_min_rows}}
QUALIFY count(*) OVER () >= 3
ORDER BY md5('42:' || news_desk)
LIMIT 3
