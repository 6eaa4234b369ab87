-- Join a running topic at its latest offsets, then restart without skipping what arrived meanwhile.
-- uses: tick_objects
SELECT topic, partition_no, offset_no, ticker_key, broker_time
FROM tick_objects
QUALIFY coalesce(
    offset_no > max(offset_no) FILTER (
        broker_time < TIMESTAMP '2025-03-11'
    ) OVER (PARTITION BY topic, partition_no), true
)
