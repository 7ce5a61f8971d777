WITH counts AS (
    SELECT news_desk, isodow(pub_time) AS d, hour(pub_time) AS h, count(*) AS n
    FROM {{shared/dated_desk_articles}}
    GROUP BY ALL
),
slots AS (
    SELECT *, unnest(range(24)) AS h
    FROM (SELECT *, unnest(range(1, 8)) AS d FROM {{desks/top_groups}})
)
SELECT news_desk, d::INTEGER AS weekday, h::INTEGER AS hour_of_day, coalesce(n, 0) AS article_count,
    coalesce(n, 0) / total AS share
FROM slots
LEFT JOIN counts USING (news_desk, d, h)
