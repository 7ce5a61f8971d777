SELECT * FROM {{desks/merge_case_variants}} WHERE news_desk IN {{shared/trend_desks}}
