-- Repair a silver table that missed some dates by replaying them from the raw archive.
-- uses: ticks
SELECT
    topic, partition_no, offset_no, ticker, price, day_high, day_low, day_open, volume, time_text, trade_date,
    CAST(broker_time AS DATE) IN (DATE '2025-03-11', DATE '2025-03-12') AS replayed
FROM ticks
WHERE is_valid
