SELECT feed_id, period, pos, id, pub_date, news_desk, headline_main, word_count
FROM {{conversion/flatten_articles}}
