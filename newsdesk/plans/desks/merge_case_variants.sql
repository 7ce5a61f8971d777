SELECT lower(news_desk) AS news_desk, month, count(*) AS spellings,
    avg(avg_word_count) AS avg_word_count
FROM {{desks/monthly_average}}
GROUP BY ALL
