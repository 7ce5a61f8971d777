SELECT feed_id, entry.key AS period, entry.value ->> '$' AS status
FROM (
    SELECT feed_id, if(json_valid(body), body, NULL) -> '$.completed' AS completed FROM manifests
), json_each(completed) AS entry
WHERE json_type(completed) = 'OBJECT' AND entry.type = 'VARCHAR'
