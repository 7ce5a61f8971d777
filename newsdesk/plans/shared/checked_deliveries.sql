WITH payloads AS (
    SELECT *, printf('%04d-%02d', archive_year, archive_month) AS period FROM deliveries
)
SELECT * FROM {{shared/verdicts}}
