-- Keep one copy of each tick that was sent more than once, also across a restart.
-- uses: ticks
WITH counted AS (
    SELECT *, broker_time >= TIMESTAMP '2025-03-12' AS is_later
    FROM ticks
    WHERE is_valid AND event_time IS NOT NULL
)
SELECT DISTINCT ticker, event_time, price, day_high, day_low, day_open, volume
FROM counted
WHERE NOT is_later
    OR coalesce(event_time + INTERVAL 48 HOUR > (SELECT max(event_time) FROM counted WHERE NOT is_later), true)
