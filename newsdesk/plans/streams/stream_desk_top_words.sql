SELECT news_desk, rank, word, n FROM {{headlines/top_term_weights}} WHERE rank <= 10
