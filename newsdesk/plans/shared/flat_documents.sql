-- Reads the enclosing statement's `nested`.
SELECT
    * EXCLUDE (doc),
    doc ->> '$._id' AS id,
    doc ->> '$.web_url' AS web_url,
    doc ->> '$.source' AS source,
    doc ->> '$.document_type' AS document_type,
    doc ->> '$.type_of_material' AS type_of_material,
    doc ->> '$.pub_date' AS pub_date,
    doc ->> '$.news_desk' AS news_desk,
    doc ->> '$.section_name' AS section_name,
    doc ->> '$.subsection_name' AS subsection_name,
    doc ->> '$.headline.main' AS headline_main,
    doc ->> '$.headline.print_headline' AS headline_print,
    doc ->> '$.headline.seo' AS headline_seo,
    doc ->> '$.snippet' AS snippet,
    doc ->> '$.lead_paragraph' AS lead_paragraph,
    TRY_CAST(regexp_extract(doc ->> '$.word_count', '^-?\d+$') AS BIGINT) AS word_count,
    doc ->> '$.byline.original' AS byline_original,
    json_transform(
        doc -> '$.keywords',
        '[{"name": "VARCHAR", "value": "VARCHAR", "rank": "BIGINT", "major": "VARCHAR"}]'
    ) AS keywords_raw,
    if(json_type(doc, '$.keywords') = 'ARRAY', doc ->> '$.keywords', '[]') AS keywords,
    doc ->> '$.print_page' AS print_page,
    doc ->> '$.print_section' AS print_section,
    CASE json_type(doc, '$.multimedia')
        WHEN 'ARRAY' THEN json_array_length(doc, '$.multimedia')::BIGINT
        WHEN 'OBJECT' THEN len(json_keys(doc, '$.multimedia'))
        ELSE 0
    END AS multimedia_count,
    doc ->> '$.language' AS language
FROM nested
