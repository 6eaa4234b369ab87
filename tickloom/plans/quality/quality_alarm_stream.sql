-- Watch the log as a stream and emit the alarm state of each finished period.
-- uses: lines
SELECT
    period_start,
    period_start + INTERVAL 5 MINUTE AS period_end,
    count(*) AS line_count,
    count(*) FILTER (is_failure) AS failure_count,
    CASE WHEN bool_or(is_failure) THEN 'ALARM' ELSE 'OK' END AS alarm_state
FROM lines
WHERE period_start + INTERVAL 7 MINUTE <= (SELECT max(log_time) FROM lines)
GROUP BY period_start
