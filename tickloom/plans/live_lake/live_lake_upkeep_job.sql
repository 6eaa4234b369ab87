-- Restart the streamed lake with added columns, compact its small files, stream on, and read every row once.
-- uses: ticks, gold_variants
WITH bars AS (
    SELECT
        *,
        coalesce(
            window_start + INTERVAL 3 MINUTE > (
                SELECT max(event_time) FROM ticks WHERE broker_time < TIMESTAMP '2025-03-12'
            ), true
        ) AS is_flagged
    FROM gold_variants
    WHERE variant = 'two restarts' AND is_closed
)
SELECT
    'silver' AS layer,
    ticker,
    time_text,
    CAST(NULL AS TIMESTAMP) AS window_start,
    price,
    CAST(volume AS BIGINT) AS volume,
    CASE WHEN broker_time >= TIMESTAMP '2025-03-12' THEN doc ->> '$.source' END AS source_tag,
    CAST(NULL AS BOOLEAN) AS is_anomaly,
    CAST(NULL AS VARCHAR) AS anomaly_reason
FROM ticks
WHERE is_valid
UNION ALL
SELECT
    'gold',
    ticker,
    NULL,
    window_start,
    avg_price,
    total_volume,
    NULL,
    CASE WHEN is_flagged THEN is_anomaly END,
    CASE WHEN is_flagged THEN anomaly_reason END
FROM bars
