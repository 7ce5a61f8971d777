SELECT news_desk, word, n FROM {{headlines/top_term_weights}} WHERE rank = 1
