WITH payloads AS (
    SELECT feed_id, period, body
    FROM raw_files JOIN {{conversion/period_from_path}} USING (feed_id, file_path)
    WHERE period IS NOT NULL
)
SELECT * FROM {{shared/verdicts}}
