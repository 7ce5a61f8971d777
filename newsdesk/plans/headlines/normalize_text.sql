SELECT id, normalized FROM {{shared/parsed_articles}}
