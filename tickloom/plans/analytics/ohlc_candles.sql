-- True open, high, low and close candles at four widths, for charts that zoom.
-- uses: good_ticks
SELECT
    width_minutes, ticker,
    time_bucket(to_minutes(width_minutes), event_time) AS window_start,
    first(price ORDER BY event_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time, tick_id) AS close_price,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    count(*) AS tick_count
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM good_ticks)
GROUP BY 1, 2, 3
