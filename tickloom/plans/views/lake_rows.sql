-- The rows of bronze and silver, and the finished bars of each variant of gold, in the columns that they share.
-- uses: ticks, gold_variants
SELECT
    'bronze' AS layer,
    CAST(broker_time AS DATE) AS trade_date,
    ticker_key AS ticker,
    CAST(NULL AS BIGINT) AS volume,
    CAST(broker_time AS DATE) AS written_on,
    NULL AS variant,
    NULL AS window_start
FROM ticks
UNION ALL
SELECT 'silver', trade_date, ticker, volume, CAST(broker_time AS DATE), NULL, NULL
FROM ticks
WHERE is_valid
UNION ALL
SELECT
    'gold',
    CAST(window_start AS DATE),
    ticker,
    total_volume,
    (
        SELECT min(broker_date)
        FROM (SELECT CAST(broker_time AS DATE) AS broker_date, max(event_time) AS latest FROM ticks GROUP BY 1)
        WHERE latest >= bar.window_start + INTERVAL 3 MINUTE
    ),
    variant,
    window_start
FROM gold_variants AS bar
WHERE is_closed
