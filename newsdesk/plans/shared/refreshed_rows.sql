-- `is_current` marks the rows that are left when the refetched periods have replaced their months.
SELECT *, is_refetched OR period NOT IN (SELECT period FROM refetched_articles) AS is_current
FROM {{shared/parsed_rows}}
