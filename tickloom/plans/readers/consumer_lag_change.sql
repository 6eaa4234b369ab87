-- Messages consumed and produced, and the change in lag, between successive snapshots.
-- uses: consumer_lag_report
WITH steps AS (
    SELECT
        lag(snapshot_time) OVER (ORDER BY snapshot_time) AS earlier_time,
        snapshot_time AS later_time
    FROM (SELECT DISTINCT snapshot_time FROM consumer_lag_report)
    QUALIFY earlier_time IS NOT NULL
),
changes AS (
    SELECT
        later_time AS snapshot_time,
        group_id, topic, partition_no,
        later.current_offset - earlier.current_offset AS consumed,
        later.log_end_offset - earlier.log_end_offset AS produced,
        earlier.offset_lag AS lag_before,
        later.offset_lag AS lag_after,
        later.offset_lag - earlier.offset_lag AS lag_change,
        coalesce(later.is_active, false) AS is_active
    FROM (
        SELECT *
        FROM consumer_lag_report
        JOIN steps ON snapshot_time = earlier_time
    ) AS earlier
    FULL JOIN (SELECT * FROM consumer_lag_report JOIN steps ON snapshot_time = later_time) AS later
        USING (later_time, group_id, topic, partition_no)
)
SELECT *
FROM changes
UNION ALL
SELECT
    snapshot_time, group_id, NULL, NULL,
    CAST(sum(consumed) AS BIGINT),
    CAST(sum(produced) AS BIGINT),
    CAST(sum(lag_before) AS BIGINT),
    CAST(sum(lag_after) AS BIGINT),
    CAST(sum(lag_change) AS BIGINT),
    bool_or(is_active)
FROM changes
GROUP BY snapshot_time, group_id
