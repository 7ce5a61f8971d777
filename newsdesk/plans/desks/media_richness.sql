SELECT
    news_desk,
    type_of_material,
    count(*) AS article_count,
    avg((multimedia_count > 0)::INTEGER) AS media_share,
    avg(multimedia_count) AS avg_media,
    avg(word_count) FILTER (multimedia_count > 0) AS avg_words_with,
    avg(word_count) FILTER (multimedia_count <= 0) AS avg_words_without
FROM articles
WHERE news_desk IS NOT NULL AND type_of_material IS NOT NULL
GROUP BY ALL
