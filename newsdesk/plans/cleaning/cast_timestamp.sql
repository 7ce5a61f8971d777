SELECT id, pub_time AS pub_date, news_desk, headline_main, word_count
FROM {{shared/parsed_articles}}
