SELECT * FROM {{desks/monthly_volume}} ORDER BY news_desk, month
