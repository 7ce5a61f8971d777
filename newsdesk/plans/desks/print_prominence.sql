SELECT
    news_desk,
    year(pub_time)::INTEGER AS pub_year,
    count(*) AS article_count,
    count(*) FILTER (print_page <> '') AS printed_count,
    count(*) FILTER (print_section = 'A' AND print_page = '1') AS front_count,
    front_count / nullif(printed_count, 0) AS front_share,
    avg(word_count) FILTER (print_section = 'A' AND print_page = '1') AS avg_front_words
FROM {{shared/dated_desk_articles}}
GROUP BY news_desk, pub_year
