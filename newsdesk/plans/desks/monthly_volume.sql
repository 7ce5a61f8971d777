SELECT news_desk, month, count(*) AS article_count FROM {{shared/dated_desk_articles}} GROUP BY ALL
