SELECT rows_before, rows_after, rows_removed FROM {{cleaning/duplicate_id_report}}
