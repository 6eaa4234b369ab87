-- Where a group's position went back or lies past the log, so that it repeats or skips messages.
-- uses: consumer_lag_report
SELECT
    snapshot_time, group_id, topic, partition_no, current_offset,
    greatest(lag(current_offset) OVER reader - current_offset, 0) AS rewound_offsets,
    greatest(-offset_lag, 0) AS skipped_offsets
FROM consumer_lag_report
WHERE current_offset IS NOT NULL
WINDOW reader AS (PARTITION BY group_id, topic, partition_no ORDER BY snapshot_time)
QUALIFY rewound_offsets > 0 OR skipped_offsets > 0
