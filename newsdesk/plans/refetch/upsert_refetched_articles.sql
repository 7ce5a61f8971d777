SELECT
    id,
    pub_time AS pub_date,
    news_desk,
    headline_main,
    word_count,
    CASE count(*) OVER (PARTITION BY id)
        WHEN 1 THEN if(is_refetched, 'inserted', 'kept')
        ELSE if(is_refetched, 'updated', 'stale')
    END AS action
FROM {{shared/latest_copies}}
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY pub_time DESC NULLS LAST, is_refetched DESC)
