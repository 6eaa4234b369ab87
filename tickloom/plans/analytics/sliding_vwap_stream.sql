-- A five-minute volume-weighted price per symbol, streamed with a new window every minute.
-- uses: good_ticks
SELECT
    opens AS window_start,
    opens + INTERVAL 5 MINUTE AS window_end,
    ticker,
    count(*) AS tick_count,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM (
    SELECT *, window_start - to_minutes(unnest(range(5))) AS opens
    FROM good_ticks
)
WHERE opens + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM good_ticks)
GROUP BY opens, ticker
