-- A record for every failed poll with its real cause, its attempts and the last good tick.
-- uses: polls
SELECT
    poll_id, ticker,
    fetched_at AS failed_at,
    coalesce(polls.error_type, 'ZeroPrice') AS error_type,
    CASE WHEN polls.error_type IS NULL THEN 'API returned zero price' ELSE error_message END AS error_message,
    attempts AS retry_count,
    last_good.c AS last_price,
    last_good.h AS last_high,
    last_good.l AS last_low,
    last_good.o AS last_open,
    last_good.fetched_at AS last_time
FROM polls
WHERE failed
