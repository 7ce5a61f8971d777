WITH sightings AS (SELECT DISTINCT id, web_url FROM articles WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM sightings AS x
    JOIN sightings AS y USING (web_url)
    WHERE web_url <> ''
    UNION
    SELECT id, id FROM sightings
)
SELECT node AS id, group_id, group_size FROM {{shared/components}}
