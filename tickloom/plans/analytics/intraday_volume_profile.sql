-- Each symbol's usual volume by time of day, to judge whether a flagged minute is just a busy time.
-- uses: good_ticks
WITH slots AS (
    SELECT
        ticker, trade_date,
        CAST(hour(event_time) * 60 + minute(event_time) // 15 * 15 AS INTEGER) AS slot_minute,
        CAST(sum(volume) AS BIGINT) AS volume
    FROM good_ticks
    GROUP BY ALL
)
SELECT
    ticker, slot_minute,
    count(*) AS day_count,
    median(volume) AS median_volume,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY ticker), 0) AS volume_share
FROM slots
GROUP BY ticker, slot_minute
