-- Reads the enclosing statement's `links(a, b)`, which holds both directions and every loop.
WITH RECURSIVE labels(node, group_id) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(labels.group_id)
    FROM labels
    JOIN links ON a = labels.node
    JOIN recurring.labels AS known ON known.node = b AND labels.group_id < known.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
