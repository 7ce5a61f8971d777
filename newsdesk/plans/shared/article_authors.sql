WITH bylines AS (
    SELECT
        row_number() OVER () AS row_id,
        news_desk,
        word_count,
        trim(regexp_replace(lower(byline_original), ' +', ' ', 'g'), ' ') AS byline
    FROM articles
),
pieces AS (
    SELECT *, unnest(regexp_split_to_array(regexp_replace(byline, '^by ', ''), ',| and ')) AS piece
    FROM bylines
)
SELECT DISTINCT row_id, news_desk, word_count, trim(piece, ' ') AS author
FROM pieces
WHERE author <> ''
