SELECT * EXCLUDE (null_columns)
FROM {{shared/null_columns}}
WHERE NOT list_has_any(null_columns, (SELECT arg_max(required, step) FROM {{shared/null_policy}}))
