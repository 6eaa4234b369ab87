-- The readings of reader positions, each once.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(snapshot_time)) AS snapshot_time)
FROM consumer_offsets
