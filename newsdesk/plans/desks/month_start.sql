SELECT id, period, month FROM {{shared/parsed_articles}} WHERE month IS NOT NULL
