-- The dead-letter stream matched with the tick stream: did each failed symbol return within five minutes?
-- uses: letters, ticks
WITH failures AS (
    SELECT *
    FROM letters
    WHERE ticker IS NOT NULL AND failed_at IS NOT NULL
),
answers AS (
    SELECT ticker, event_time, price
    FROM ticks
    WHERE is_valid AND ticker IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    topic, partition_no, offset_no, failures.ticker, failed_at,
    min(event_time) AS recovered_at,
    first(price ORDER BY event_time, price) AS recovered_price
FROM failures
LEFT JOIN answers
    ON answers.ticker = failures.ticker
        AND event_time > failed_at
        AND event_time <= failed_at + INTERVAL 5 MINUTE
WHERE failed_at + INTERVAL 7 MINUTE < (SELECT max(failed_at) FROM failures)
    AND failed_at + INTERVAL 7 MINUTE < (SELECT max(event_time) FROM answers)
GROUP BY ALL
