-- Every message accounted for by day: what reaches silver and gold, changes date, or was sent twice.
-- uses: ticks
SELECT
    broker_date,
    count(*) AS bronze_count,
    count(*) FILTER (is_valid) AS silver_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    count(*) FILTER (is_valid AND trade_date IS NULL) AS undated_count,
    count(*) FILTER (is_valid AND trade_date <> broker_date) AS other_date_count,
    count(event_time) AS gold_input_count,
    count(event_time) FILTER (NOT is_valid) AS gold_only_count,
    count(msg_value) FILTER (copy_no > 1) AS resent_count
FROM (
    SELECT
        *,
        CAST(broker_time AS DATE) AS broker_date,
        row_number() OVER (PARTITION BY topic, partition_no, msg_key, msg_value ORDER BY offset_no) AS copy_no
    FROM ticks
)
GROUP BY broker_date
