-- Stream the topic into bronze, silver and gold across a stop and restart, and sum up each layer by date.
-- uses: ticks, gold_variants
SELECT
    'bronze' AS layer,
    CAST(broker_time AS DATE) AS trade_date,
    count(*) AS row_count,
    count(DISTINCT ticker_key) AS ticker_count,
    CAST(NULL AS BIGINT) AS total_volume,
    CAST(NULL AS BIGINT) AS anomaly_count
FROM ticks
GROUP BY 2
UNION ALL
SELECT
    'silver',
    trade_date,
    count(*),
    count(DISTINCT ticker),
    CAST(sum(volume) AS BIGINT),
    NULL
FROM ticks
WHERE is_valid
GROUP BY 2
UNION ALL
SELECT
    'gold',
    CAST(window_start AS DATE),
    count(*),
    count(DISTINCT ticker),
    CAST(sum(total_volume) AS BIGINT),
    count(*) FILTER (is_anomaly)
FROM gold_variants
WHERE variant = 'one restart' AND is_closed
GROUP BY 2
