SELECT
    (2 - grouping(section_name) - grouping(subsection_name))::INTEGER AS depth,
    section_name,
    subsection_name,
    count(*) AS article_count,
    count(DISTINCT id) AS distinct_ids,
    avg(word_count) AS avg_word_count
FROM articles
GROUP BY ROLLUP (section_name, subsection_name)
