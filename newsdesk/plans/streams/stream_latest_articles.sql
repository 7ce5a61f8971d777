SELECT id, pub_time AS pub_date, news_desk, headline_main, word_count, copies
FROM {{shared/latest_copies}}
WHERE NOT is_refetched
