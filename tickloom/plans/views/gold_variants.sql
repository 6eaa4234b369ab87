-- Gold bars over all ticks, over valid ticks, and over the ticks that a restarted stream still counts.
-- uses: ticks
WITH timed AS (
    SELECT
        *,
        CAST(broker_time AS DATE) AS broker_date,
        broker_time >= TIMESTAMP '2025-03-12' AS is_later,
        broker_time >= TIMESTAMP '2025-03-14' AS is_last
    FROM ticks
    WHERE event_time IS NOT NULL
),
counted AS (
    SELECT 'all' AS variant, *
    FROM timed
    UNION ALL
    SELECT 'valid', *
    FROM timed
    WHERE is_valid
    UNION ALL
    SELECT 'daily restarts', *
    FROM timed AS tick
    WHERE coalesce(
        window_start + INTERVAL 3 MINUTE > (
            SELECT max(event_time)
            FROM timed
            WHERE broker_date < tick.broker_date
        ), true
    )
    UNION ALL
    SELECT 'one restart', *
    FROM timed AS tick
    WHERE coalesce(
        window_start + INTERVAL 3 MINUTE > (
            SELECT max(event_time)
            FROM timed
            WHERE is_later < tick.is_later
        ), true
    )
    UNION ALL
    SELECT 'two restarts', *
    FROM timed AS tick
    WHERE coalesce(
        window_start + INTERVAL 3 MINUTE > (
            SELECT max(event_time)
            FROM timed
            WHERE is_later < tick.is_later OR is_last < tick.is_last
        ), true
    )
),
bars AS (
    SELECT
        variant, window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        ticker,
        CAST(
            sign(sum(micros)) * (
                (abs(sum(micros)) + 5000 * count(micros)) // (10000 * nullif(count(micros), 0))
            ) AS DOUBLE
        ) / 100 AS avg_price,
        min(day_low) AS min_price,
        max(day_high) AS max_price,
        CAST(sum(volume) AS BIGINT) AS total_volume,
        count(*) AS tick_count,
        bool_or(NOT is_later) AS has_earlier,
        bool_or(is_later) AS has_later,
        window_start + INTERVAL 3 MINUTE <= max(max(event_time)) OVER (PARTITION BY variant) AS is_closed
    FROM counted
    GROUP BY variant, window_start, ticker
)
SELECT
    bars.*,
    total_volume > coalesce(volume_threshold, 1000000) AS is_anomaly,
    CASE WHEN is_anomaly THEN CAST(total_volume AS VARCHAR) END AS anomaly_reason
FROM bars
LEFT JOIN volume_thresholds USING (ticker)
