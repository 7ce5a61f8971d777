SELECT id, web_url, period
FROM articles
QUALIFY web_url IS NULL OR count(*) OVER (PARTITION BY web_url) = 1
