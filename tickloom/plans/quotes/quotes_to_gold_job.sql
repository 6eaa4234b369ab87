-- The system end to end: polls are published, streamed into bronze and silver, and summed up as gold bars.
-- uses: polls
WITH published AS (
    SELECT *, CAST(CAST(TRY_CAST(c AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) * 1000000 AS BIGINT) AS micros
    FROM polls
    WHERE NOT failed
),
bars AS (
    SELECT
        date_trunc('minute', fetched_at) AS window_start,
        date_trunc('minute', fetched_at) + INTERVAL 1 MINUTE AS window_end,
        ticker,
        CAST(
            sign(sum(micros)) * (
                (abs(sum(micros)) + 5000 * count(micros)) // (10000 * nullif(count(micros), 0))
            ) AS DOUBLE
        ) / 100 AS avg_price,
        min(l) AS min_price,
        max(h) AS max_price,
        CAST(0 AS BIGINT) AS total_volume
    FROM published
    GROUP BY 1, 2, 3
)
SELECT
    bars.*,
    0 > coalesce(volume_threshold, 1000000) AS is_anomaly,
    CASE WHEN is_anomaly THEN '0' END AS anomaly_reason
FROM bars
LEFT JOIN volume_thresholds USING (ticker)
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(fetched_at) FROM published)
