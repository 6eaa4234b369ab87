-- The dead-letter topic, with times as plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time)
FROM dead_letter_messages
