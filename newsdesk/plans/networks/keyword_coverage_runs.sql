WITH daily AS (
    SELECT tag_name, tag_value, pub_time::DATE AS pub_day, count(*) AS n
    FROM {{shared/article_tags}}
    WHERE pub_time IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT tag_name, tag_value, pub_day
    FROM daily
    WINDOW history AS (PARTITION BY tag_name, tag_value ORDER BY pub_day)
    QUALIFY coalesce(pub_day - lag(pub_day) OVER history, 8) > 7
)
SELECT tag_name, tag_value, starts.pub_day AS first_day, max(daily.pub_day) AS last_day,
    count(*) AS active_days, sum(n)::BIGINT AS article_count
FROM daily
ASOF JOIN starts USING (tag_name, tag_value, pub_day)
GROUP BY ALL
HAVING article_count >= 3
