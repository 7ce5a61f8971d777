SELECT DISTINCT month, strftime(month, '%B, %Y') AS month_label FROM {{desks/month_start}}
