WITH valid AS (SELECT * FROM {{shared/polled_answers}} WHERE defect IS NULL),
earlier AS (WITH answers AS (FROM valid WHERE is_early) FROM {{shared/cleaned_answers}}),
later AS (WITH answers AS (FROM valid) FROM {{shared/cleaned_answers}})
SELECT later.*,
    CASE WHEN earlier.id IS NULL THEN 'inserted' WHEN earlier = later THEN 'unchanged'
        ELSE 'updated' END AS change
FROM later LEFT JOIN earlier ON earlier.id = later.id
UNION ALL
SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (id)
