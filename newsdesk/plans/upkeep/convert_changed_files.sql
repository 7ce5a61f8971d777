WITH converted AS (
    FROM {{shared/file_versions}}
    WHERE defect IS NULL
    QUALIFY run = max(run) OVER (PARTITION BY feed_id, period)
),
nested AS (
    SELECT feed_id, period, unnest(range(n_docs))::INTEGER AS pos, run, unnest(docs) AS doc
    FROM converted
)
SELECT feed_id, period, pos, run AS converted_in_run, id, pub_date, news_desk, headline_main,
    word_count
FROM {{shared/flat_documents}}
