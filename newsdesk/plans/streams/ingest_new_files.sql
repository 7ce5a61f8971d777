WITH stored AS {{conversion/flatten_articles}}
SELECT * FROM {{shared/inventory}}
