-- Each group's lag as real messages, bytes and waiting time.
-- uses: consumer_lag_report, whole_log
SELECT
    snapshot_time, group_id, topic, partition_no,
    count(*) AS backlog_messages,
    CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS backlog_bytes,
    min(offset_no) AS next_offset,
    epoch_us(snapshot_time) - epoch_us(min_by(broker_time, offset_no)) AS wait_micros
FROM consumer_lag_report
JOIN whole_log USING (topic, partition_no)
WHERE offset_no >= current_offset AND offset_no < log_end_offset
GROUP BY snapshot_time, group_id, topic, partition_no
