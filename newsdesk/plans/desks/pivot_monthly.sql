PIVOT (
    SELECT news_desk, strftime(month, '%Y-%m') AS label, article_count
    FROM {{desks/keep_top_groups}}
)
ON label
USING coalesce(sum(article_count), 0)::BIGINT
