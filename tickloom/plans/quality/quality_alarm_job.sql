-- Turn marked log lines into a failure metric and give the alarm state of every five minutes.
-- uses: lines
SELECT
    period_start,
    period_start + INTERVAL 5 MINUTE AS period_end,
    count(*) FILTER (is_failure) AS failure_count,
    CASE WHEN bool_or(is_failure) THEN 'ALARM' ELSE 'OK' END AS alarm_state
FROM (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
    FROM lines
)
LEFT JOIN lines USING (period_start)
GROUP BY period_start
