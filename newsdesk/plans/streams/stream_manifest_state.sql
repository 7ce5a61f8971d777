SELECT
    feed_id,
    sum(successes)::BIGINT AS success_count,
    sum(failures)::BIGINT AS failed_count,
    count(*) FILTER (latest_status = 'success') AS periods_done,
    count(*) FILTER (latest_status = 'failed') AS periods_failed,
    make_timestamp(epoch_us(max(last_logged_at))) AS last_logged_at
FROM {{shared/log_tallies}}
GROUP BY feed_id
