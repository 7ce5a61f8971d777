SELECT
    feed_id,
    file_path,
    if(
        regexp_full_match(file_path, '\d{4}/\d\d\.json'),
        file_path[1:4] || '-' || file_path[6:7],
        NULL
    ) AS period
FROM raw_files
