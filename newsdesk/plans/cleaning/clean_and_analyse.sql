-- The cleaned rows stand in for the articles table in the four analyses.
WITH cleaned AS MATERIALIZED {{cleaning/clean_articles}}
SELECT * FROM (
    WITH articles AS (
        SELECT * REPLACE (strftime(pub_date, '%Y-%m-%dT%H:%M:%S') AS pub_date) FROM cleaned
    )
    SELECT 'top_word_per_desk' AS analysis, count(*) AS n_rows FROM {{headlines/top_word_per_desk}}
    UNION ALL
    SELECT 'desk_word_weights', count(*) FROM {{headlines/desk_word_weights}}
    UNION ALL
    SELECT 'desk_volume_matrix', count(*) FROM {{desks/desk_volume_matrix}}
    UNION ALL
    SELECT 'desk_length_trend', count(*) FROM {{desks/desk_length_trend}}
)
