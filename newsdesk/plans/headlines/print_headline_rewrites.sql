WITH both_headlines AS (
    SELECT
        *,
        regexp_replace(lower(headline_print), '[^a-z\t-\r\x1c-\x1f\x{85}\p{Z}]', '', 'g')
            AS printed,
        [w FOR w IN regexp_extract_all(printed, '[a-z]{3,}') IF NOT list_contains(stop_list, w)]
            AS paper
    FROM {{shared/parsed_articles}}
    WHERE news_desk IS NOT NULL AND headline_main <> '' AND headline_print <> ''
)
SELECT
    news_desk,
    count(*) AS pairs,
    count(*) FILTER (headline_main = headline_print) AS identical,
    avg(len(list_intersect(words, paper)) / nullif(len(list_distinct(words || paper)), 0))
        AS avg_overlap
FROM both_headlines
GROUP BY news_desk
