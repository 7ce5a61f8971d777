SELECT * FROM {{desks/group_totals}} ORDER BY total DESC, news_desk LIMIT 10
