SELECT feed_id, period, pos, multimedia_count FROM {{conversion/flatten_articles}}
