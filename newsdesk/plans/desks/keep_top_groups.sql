SELECT * FROM {{desks/monthly_volume}} SEMI JOIN {{desks/top_groups}} USING (news_desk)
