SELECT feed_id, period, unnest(range(n_docs))::INTEGER AS pos, unnest(docs) AS doc
FROM {{shared/checked_files}}
