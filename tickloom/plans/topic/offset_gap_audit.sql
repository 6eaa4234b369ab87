-- The holes in the offsets of both topics, to check that no message was lost.
-- uses: whole_log
SELECT
    topic, partition_no,
    lag(offset_no) OVER log + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    offset_no - lag(offset_no) OVER log - 1 AS missing_count,
    lag(broker_time) OVER log AS time_before,
    broker_time AS time_after
FROM whole_log
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
