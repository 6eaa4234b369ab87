-- Each time the alarm fired and cleared, so that an incident gives one notification.
-- uses: lines
SELECT
    min(period_start) AS alarm_start,
    max(period_start) + INTERVAL 5 MINUTE AS alarm_end,
    count(DISTINCT period_start) AS period_count,
    count(*) AS failure_count,
    count(DISTINCT log_stream) AS stream_count,
    max(period_start) = (SELECT max(period_start) FROM lines) AS is_open
FROM (
    SELECT *, period_start - to_minutes(5 * dense_rank() OVER (ORDER BY period_start)) AS incident
    FROM lines
    WHERE is_failure
)
GROUP BY incident
