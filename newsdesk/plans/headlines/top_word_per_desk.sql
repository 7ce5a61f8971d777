SELECT * FROM {{headlines/top_term}} SEMI JOIN {{headlines/groups_with_min_rows}} USING (news_desk)
