SELECT feed_id, period, pos, keywords FROM {{conversion/flatten_articles}}
