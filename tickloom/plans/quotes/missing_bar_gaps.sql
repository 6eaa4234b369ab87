-- The minutes in which a symbol has no valid tick, telling recorded failures from silent losses.
-- uses: letters, ticks
WITH covered AS (
    SELECT DISTINCT ticker, window_start
    FROM ticks
    WHERE is_valid AND ticker IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT
        ticker,
        window_start + INTERVAL 1 MINUTE AS gap_start,
        lead(window_start) OVER (PARTITION BY ticker ORDER BY window_start) AS gap_end
    FROM covered
)
SELECT
    gaps.ticker, gap_start, gap_end,
    date_diff('minute', gap_start, gap_end) AS missing_minutes,
    count(failed_at) AS letter_count,
    count(failed_at) = 0 AS is_silent
FROM gaps
LEFT JOIN letters ON letters.ticker = gaps.ticker AND failed_at >= gap_start AND failed_at < gap_end
WHERE date_diff('minute', gap_start, gap_end) BETWEEN 1 AND 60
GROUP BY ALL
