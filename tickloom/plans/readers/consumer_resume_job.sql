-- Restart a stopped group at its saved offsets, decode its backlog and commit its new positions.
-- uses: snapshots, ticks
WITH positions AS (
    SELECT topic, partition_no, current_offset
    FROM snapshots
    WHERE group_id = 'spot-check'
    QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY topic, partition_no)
)
SELECT topic, partition_no, offset_no, ticker_key, price, time_text
FROM ticks
LEFT JOIN positions USING (topic, partition_no)
WHERE coalesce(offset_no >= current_offset, true)
