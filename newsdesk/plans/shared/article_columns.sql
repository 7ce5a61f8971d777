SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS step
FROM (
    SELECT [
        'id', 'web_url', 'source', 'document_type', 'type_of_material', 'pub_date', 'news_desk',
        'section_name', 'subsection_name', 'headline_main', 'headline_print', 'headline_seo',
        'snippet', 'lead_paragraph', 'word_count', 'byline_original', 'keywords_raw', 'keywords',
        'print_page', 'print_section', 'multimedia_count', 'language'
    ] AS names
)
