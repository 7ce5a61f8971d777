SELECT delivery_id, feed_id, printf('%04d-%02d', archive_year, archive_month) AS period
FROM deliveries
