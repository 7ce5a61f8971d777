SELECT news_desk, count(*) AS total FROM {{shared/dated_desk_articles}} GROUP BY news_desk
