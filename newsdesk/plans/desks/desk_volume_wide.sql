PIVOT (
    SELECT
        news_desk,
        year(month)::INTEGER AS pub_year,
        unnest([strftime(month, 'm%m'), 'year_total']) AS label,
        article_count
    FROM {{desks/desk_volume_matrix}}
)
ON label IN (
    'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12', 'year_total'
)
USING coalesce(sum(article_count), 0)::BIGINT
