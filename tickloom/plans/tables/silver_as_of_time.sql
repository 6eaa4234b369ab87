-- Write silver at the end of each day, and show what it knew about each symbol at a past moment.
-- uses: ticks
SELECT
    trade_date, ticker,
    count(*) AS tick_count,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    max(event_time) AS last_event_time,
    max(written_at) AS last_write_time
FROM (
    SELECT *, CAST(broker_time AS DATE) + INTERVAL 1 DAY AS written_at
    FROM ticks
)
WHERE is_valid AND written_at <= TIMESTAMP '2025-03-12 22:55:00'
GROUP BY ALL
