SELECT
    lower(news_desk) AS news_desk,
    count(*) AS n,
    if(count(DISTINCT x) > 1, regr_slope(word_count, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(word_count, x), NULL) AS intercept
FROM (
    SELECT *, date_diff('month', DATE '2022-01-01', month) AS x FROM {{shared/dated_desk_articles}}
)
WHERE word_count IS NOT NULL
GROUP BY ALL
