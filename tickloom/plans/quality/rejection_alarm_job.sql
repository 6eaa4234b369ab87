-- From bad message to alarm: stream rejections into the quarantine and the quality log, then judge that log.
-- uses: ticks
WITH judged AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, broker_time) AS period_start, is_valid
    FROM ticks
)
SELECT
    period_start,
    period_start + INTERVAL 5 MINUTE AS period_end,
    count(*) FILTER (NOT is_valid) AS failure_count,
    CASE WHEN failure_count > 0 THEN 'ALARM' ELSE 'OK' END AS alarm_state
FROM (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
    FROM judged
)
LEFT JOIN judged USING (period_start)
GROUP BY period_start
