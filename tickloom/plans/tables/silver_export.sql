-- Copy silver to a plain Parquet folder that other tools can read, and account for what was copied.
-- uses: ticks
SELECT
    trade_date, ticker,
    count(*) AS row_count,
    min(price) AS lowest_price,
    max(price) AS highest_price,
    CAST(sum(volume) AS BIGINT) AS total_volume
FROM ticks
WHERE is_valid
GROUP BY ALL
