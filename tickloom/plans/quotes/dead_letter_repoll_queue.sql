-- The work list for reprocessing dead letters: each symbol and minute that failed polls left without a tick.
-- uses: ticks, letters
SELECT
    ticker,
    date_trunc('minute', failed_at) AS window_start,
    count(*) AS letter_count,
    max(failed_at) AS last_failure,
    max(last_time) AS last_known_time
FROM letters AS letter
WHERE ticker IS NOT NULL AND failed_at IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM ticks AS tick
    WHERE tick.is_valid
        AND tick.ticker = letter.ticker
        AND tick.window_start = date_trunc('minute', letter.failed_at)
)
GROUP BY ALL
