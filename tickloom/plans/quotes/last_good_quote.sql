-- Every poll's route, with its symbol's previous published quote and that quote's age.
-- uses: polls
SELECT
    poll_id, ticker, fetched_at,
    CASE WHEN failed THEN 'dead_letter' ELSE 'tick' END AS route,
    last_good.poll_id AS last_poll_id,
    last_good.c AS last_price,
    epoch_us(fetched_at) - epoch_us(last_good.fetched_at) AS age_micros
FROM polls
