-- Periods in which a group made no progress while messages waited, telling stopped readers from stuck ones.
-- uses: consumer_lag_report
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY snapshot_time)
            - row_number() OVER (
                PARTITION BY group_id, topic, partition_no, current_offset, offset_lag > 0
                ORDER BY snapshot_time
            ) AS run_no
    FROM consumer_lag_report
)
SELECT
    group_id, topic, partition_no,
    min(snapshot_time) AS first_snapshot,
    max(snapshot_time) AS last_snapshot,
    count(*) AS snapshot_count,
    current_offset,
    max(offset_lag) AS max_lag,
    CASE WHEN bool_and(is_active) THEN 'stuck' WHEN bool_or(is_active) THEN 'mixed' ELSE 'stopped' END AS cause
FROM numbered
WHERE offset_lag > 0
GROUP BY group_id, topic, partition_no, current_offset, run_no
HAVING count(*) >= 3
