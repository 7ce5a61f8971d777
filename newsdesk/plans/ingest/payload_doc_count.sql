WITH payloads AS (SELECT * FROM raw_files)
SELECT feed_id, file_path, n_docs AS doc_count FROM {{shared/verdicts}}
