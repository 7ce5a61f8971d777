SELECT id, pub_time AS pub_date, news_desk, headline_main, word_count, web_url, period
FROM (
    SELECT * FROM {{shared/latest_copies}} WHERE NOT is_refetched
    UNION ALL BY NAME
    SELECT * FROM {{shared/parsed_articles}} WHERE id IS NULL
)
