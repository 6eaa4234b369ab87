-- Write silver in one version per half-day of arrival, and read it as it stood after an earlier write.
-- uses: ticks
SELECT
    dense_rank() OVER (ORDER BY time_bucket(INTERVAL 12 HOUR, broker_time)) - 1 AS version_no,
    ticker, price, day_high, day_low, day_open, volume, time_text, trade_date
FROM ticks
WHERE is_valid
QUALIFY version_no <= 5
