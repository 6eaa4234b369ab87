-- The place, key, price and time of every message from the earliest on, as a new reader checks a topic.
-- uses: ticks
SELECT topic, partition_no, offset_no, ticker_key, price, time_text
FROM ticks
