-- Stop the layers one after another, and report each one's lag per partition before and after they catch up.
-- uses: tick_log
WITH landed AS (
    SELECT *, min(broker_time) OVER (PARTITION BY topic, partition_no ORDER BY offset_no DESC) AS landed_at
    FROM tick_log
),
stages (stage, layer, read_until, landed_until) AS (
    VALUES
        ('stopped', 'gold', TIMESTAMP '2025-03-11', TIMESTAMP '2025-03-14'),
        ('stopped', 'silver', TIMESTAMP '2025-03-12', TIMESTAMP '2025-03-14'),
        ('stopped', 'bronze', TIMESTAMP '2025-03-13', TIMESTAMP '2025-03-14'),
        ('resumed', 'gold', TIMESTAMP 'infinity', TIMESTAMP 'infinity'),
        ('resumed', 'silver', TIMESTAMP 'infinity', TIMESTAMP 'infinity'),
        ('resumed', 'bronze', TIMESTAMP 'infinity', TIMESTAMP 'infinity')
)
SELECT
    stage,
    layer,
    topic,
    partition_no,
    max(offset_no) FILTER (landed_at < read_until) + 1 AS current_offset,
    max(offset_no) + 1 AS log_end_offset,
    log_end_offset - current_offset AS offset_lag,
    count(*) FILTER (landed_at >= read_until) AS backlog_messages
FROM landed
JOIN stages ON landed_at < landed_until
GROUP BY stage, layer, topic, partition_no
