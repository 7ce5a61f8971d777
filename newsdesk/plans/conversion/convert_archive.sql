SELECT feed_id, period, if(defect IS NULL, 'success', 'failed') AS status, defect AS reason,
    n_docs AS rows_written
FROM {{shared/checked_files}}
