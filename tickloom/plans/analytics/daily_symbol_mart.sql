-- A daily serving table per symbol built in two loads, the second restating the days that it changes.
-- uses: good_ticks, minute_bars
WITH days AS (
    SELECT
        ticker, trade_date,
        first(price ORDER BY event_time, tick_id) AS open_price,
        last(price ORDER BY event_time, tick_id) AS close_price,
        CAST(sum(volume) AS BIGINT) AS total_volume
    FROM good_ticks
    GROUP BY ALL
),
flags AS (
    SELECT ticker, trade_date, count(*) FILTER (volume > coalesce(volume_threshold, 1000000)) AS anomaly_minutes
    FROM minute_bars
    LEFT JOIN volume_thresholds USING (ticker)
    GROUP BY ALL
)
SELECT
    *,
    lag(close_price) OVER symbol AS prev_close,
    close_price / lag(close_price) OVER symbol AS close_ratio
FROM days
JOIN flags USING (ticker, trade_date)
WINDOW symbol AS (PARTITION BY ticker ORDER BY trade_date)
