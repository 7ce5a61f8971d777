SELECT * FROM {{shared/parsed_rows}} WHERE NOT is_refetched
