SELECT * EXCLUDE (required), rows_before - if(action = 'drop_rows', null_count, 0) AS rows_after
FROM {{shared/null_policy}}
