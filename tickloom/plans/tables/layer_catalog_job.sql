-- Register stored silver and gold for SQL, add later dates, discover again and count by table name.
-- uses: ticks, gold_bars_batch
SELECT
    'silver' AS layer,
    trade_date, ticker,
    count(*) AS row_count,
    CAST(sum(volume) AS BIGINT) AS total_volume
FROM ticks
WHERE is_valid
GROUP BY 2, 3
UNION ALL
SELECT
    'gold',
    CAST(window_start AS DATE),
    ticker,
    count(*),
    CAST(sum(total_volume) AS BIGINT)
FROM gold_bars_batch
GROUP BY 2, 3
