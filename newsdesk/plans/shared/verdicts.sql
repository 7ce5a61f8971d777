-- Reads the enclosing statement's `payloads`.
SELECT
    * EXCLUDE (payload),
    CASE
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(payload, '$.response') IS DISTINCT FROM 'OBJECT' THEN 'missing_response'
        WHEN json_type(payload, '$.response.docs') IS DISTINCT FROM 'ARRAY' THEN 'missing_docs'
        WHEN json_array_length(payload, '$.response.docs') = 0 THEN 'empty'
    END AS defect,
    if(defect IS NULL, json_extract(payload, '$.response.docs[*]'), []) AS docs,
    len(docs) AS n_docs
FROM (SELECT *, if(json_valid(body), body, NULL) AS payload FROM payloads)
