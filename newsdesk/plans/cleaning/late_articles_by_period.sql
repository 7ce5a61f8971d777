SELECT
    period,
    month,
    date_diff(
        'month', month, TRY_CAST(regexp_extract(period, '^\d{4}-\d\d$') || '-01' AS DATE)
    )::INTEGER AS lag_months,
    count(*) AS article_count,
    count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM {{shared/parsed_articles}}
WHERE month IS NOT NULL
GROUP BY period, month
