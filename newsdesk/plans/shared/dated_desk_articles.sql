SELECT * FROM {{shared/parsed_articles}} WHERE news_desk IS NOT NULL AND pub_time IS NOT NULL
