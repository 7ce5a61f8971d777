-- The lead paragraph stands in for the headline in the statement that splits words.
WITH leads AS (SELECT * REPLACE (lead_paragraph AS headline_main) FROM articles)
SELECT * FROM (
    WITH articles AS (SELECT * FROM leads) SELECT id, words FROM {{shared/parsed_articles}}
)
