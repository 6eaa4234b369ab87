-- How far each reader group is behind in each partition, and whether a reader is attached.
-- uses: snapshots, whole_log
WITH ends AS (
    SELECT
        *,
        (
            SELECT max(offset_no) + 1
            FROM whole_log AS message
            WHERE message.topic = reading.topic
                AND message.partition_no = reading.partition_no
                AND broker_time <= snapshot_time
        ) AS log_end_offset
    FROM snapshots AS reading
)
SELECT
    snapshot_time, group_id, topic, partition_no, current_offset, log_end_offset,
    log_end_offset - current_offset AS offset_lag,
    CAST(
        sum(log_end_offset - current_offset) OVER (PARTITION BY snapshot_time, group_id) AS BIGINT
    ) AS group_lag,
    consumer_id,
    consumer_id IS NOT NULL AS is_active
FROM ends
