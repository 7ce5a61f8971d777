-- The rows that survive the policy stand in for the articles table when copies are resolved.
WITH complete AS {{shared/complete_articles}}
SELECT * FROM (
    WITH articles AS (SELECT * FROM complete)
    SELECT id, pub_time AS pub_date, news_desk, headline_main, word_count
    FROM {{shared/latest_copies}}
    WHERE NOT is_refetched AND pub_time IS NOT NULL
)
