WITH cells AS {{desks/keep_top_groups}}
SELECT
    news_desk,
    month,
    strftime(month, '%B, %Y') AS month_label,
    coalesce(cells.article_count, 0) AS article_count,
    ln(1 + coalesce(cells.article_count, 0)) AS log_count
FROM (
    SELECT DISTINCT news_desk, unnest((SELECT list(DISTINCT month) FROM cells)) AS month FROM cells
)
LEFT JOIN cells USING (news_desk, month)
ORDER BY news_desk, month
