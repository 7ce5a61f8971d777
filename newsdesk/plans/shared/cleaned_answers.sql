-- Cleans the documents of each month's latest row among the enclosing statement's `answers`.
WITH held AS (
    FROM answers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, period ORDER BY fetched_at DESC, delivery_id DESC
    )
),
nested AS (SELECT period, unnest(docs) AS doc FROM held),
articles AS {{shared/flat_documents}}
SELECT * FROM {{cleaning/clean_articles}}
