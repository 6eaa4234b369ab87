-- The good polls as typed ticks, ready to be added to the tick history without a trip through the topic.
-- uses: polls
SELECT
    poll_id - min(poll_id) OVER () + (SELECT coalesce(max(tick_id), 0) + 1 FROM tick_history) AS tick_id,
    ticker,
    fetched_at AS event_time,
    c AS price,
    h AS day_high,
    l AS day_low,
    o AS day_open,
    0 AS volume,
    feed,
    fetched_at AS received_at
FROM polls
WHERE NOT failed
