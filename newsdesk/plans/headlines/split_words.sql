SELECT id, pieces FROM {{shared/parsed_articles}}
