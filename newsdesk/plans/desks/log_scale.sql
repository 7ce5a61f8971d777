SELECT *, ln(1 + article_count) AS log_count FROM {{desks/monthly_volume}}
