-- Log lines with their alarm period, and whether they mark a failure.
SELECT
    * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time),
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(log_time))) AS period_start,
    coalesce(contains(message, 'DATA_QUALITY_FAILURE'), false) AS is_failure
FROM log_lines
