SELECT feed_id, printf('%04d-%02d', y, m) AS period
FROM feeds,
    generate_series(coalesce(start_year, 2022), least(coalesce(end_year, 2024), 2025)) AS years(y),
    generate_series(1, 12) AS months(m)
WHERE (y, m) <= (2025, 1)
