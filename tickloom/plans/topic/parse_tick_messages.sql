-- Every message as a typed tick with event time and trade date. Bad payloads give nulls.
-- uses: ticks
SELECT
    topic, partition_no, offset_no, ticker, price, day_high, day_low, day_open, volume, time_text, event_time,
    trade_date
FROM ticks
