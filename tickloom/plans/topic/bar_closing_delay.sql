-- How long each minute's bars wait for the watermark, which is how stale gold is even without any lag.
-- uses: ticks
WITH minutes AS (
    SELECT
        window_start,
        count(*) AS tick_count,
        min(broker_time) AS first_arrival
    FROM ticks
    WHERE event_time IS NOT NULL
    GROUP BY window_start
),
closed AS (
    SELECT
        window_start, tick_count,
        (
            SELECT min(first_arrival)
            FROM minutes
            WHERE window_start >= bar.window_start + INTERVAL 3 MINUTE
        ) AS closed_at
    FROM minutes AS bar
)
SELECT *, epoch_us(closed_at) - epoch_us(window_start + INTERVAL 1 MINUTE) AS wait_micros
FROM closed
