-- Polls with their outcome and their symbol's latest earlier good poll.
SELECT
    *,
    last_value(
        CASE
            WHEN NOT failed THEN {'poll_id': poll_id, 'fetched_at': fetched_at, 'c': c, 'h': h, 'l': l, 'o': o}
        END IGNORE NULLS
    ) OVER (
        PARTITION BY ticker ORDER BY fetched_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_good
FROM (
    SELECT
        * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        error_type IS NOT NULL OR c IS NOT DISTINCT FROM 0 AS failed
    FROM quote_polls
)
