SELECT id, pub_date, news_desk, headline_main, word_count FROM {{shared/complete_articles}}
