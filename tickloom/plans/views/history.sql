-- The tick history, with times as plain UTC.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(received_at)) AS received_at
    )
FROM tick_history
