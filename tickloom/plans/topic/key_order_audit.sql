-- Whether each key's ticks lie in time order in their partition, and really belong to that key's symbol.
-- uses: ticks
SELECT
    topic, partition_no, ticker_key,
    count(*) AS tick_count,
    count(*) FILTER (event_time < newest) AS overtaken_ticks,
    max(epoch_us(newest) - epoch_us(event_time)) AS max_behind_micros,
    count(*) FILTER (ticker IS DISTINCT FROM ticker_key) AS miskeyed_ticks
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY topic, partition_no, ticker_key ORDER BY offset_no) AS newest
    FROM ticks
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
