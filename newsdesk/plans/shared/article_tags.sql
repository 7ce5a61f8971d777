SELECT DISTINCT row_id, pub_time, month, tag.name AS tag_name, tag.value AS tag_value
FROM (
    SELECT row_id, pub_time, month, unnest(keywords_raw) AS tag
    FROM (SELECT row_number() OVER () AS row_id, * FROM {{shared/parsed_articles}})
)
WHERE tag.name <> '' AND tag.value <> ''
