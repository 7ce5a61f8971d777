SELECT id, headline_main, words, len(pieces) - len(words) AS n_dropped
FROM {{shared/parsed_articles}}
