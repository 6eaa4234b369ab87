-- How many ticks and bars each watermark delay would lose at worst, to choose the delay for gold.
-- uses: ticks
WITH arrivals AS (
    SELECT
        *,
        max(event_time) OVER (
            ORDER BY broker_time, topic, partition_no, offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1
            PRECEDING
        ) AS frontier
    FROM ticks
    WHERE event_time IS NOT NULL
),
judged AS (
    SELECT *, window_start + to_seconds(60 + delay_seconds) <= frontier AS is_lost
    FROM (
        SELECT
            broker_time, ticker, window_start, frontier,
            unnest([0, 30, 120, 300, 900, 3600]) AS delay_seconds
        FROM arrivals
    )
)
SELECT
    CAST(broker_time AS DATE) AS broker_date,
    delay_seconds,
    count(*) AS tick_count,
    count(*) FILTER (is_lost) AS lost_ticks,
    count(DISTINCT {'ticker': ticker, 'start': window_start}) FILTER (is_lost) AS bars_affected
FROM judged
GROUP BY ALL
