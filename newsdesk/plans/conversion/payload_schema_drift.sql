WITH objects AS (
    SELECT period, doc, count(*) OVER (PARTITION BY period) AS total
    FROM {{shared/file_documents}}
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    period,
    entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS docs,
    count(*) / any_value(total) AS share
FROM objects, json_each(doc) AS entry
GROUP BY ALL
