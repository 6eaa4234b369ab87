-- The dead-letter stream grouped into outages per symbol, each reported once it is over.
-- uses: letters
WITH counted AS (
    SELECT
        *,
        failed_at > lag(failed_at) OVER (
            PARTITION BY ticker ORDER BY failed_at
        ) + INTERVAL 60 SECOND AS after_pause
    FROM letters
    WHERE ticker IS NOT NULL AND failed_at IS NOT NULL
)
SELECT
    ticker,
    min(failed_at) AS first_failure,
    max(failed_at) AS last_failure,
    count(*) AS letter_count,
    count(*) FILTER (error_type = 'ZeroPrice') AS zero_price_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY failed_at) AS outage_no
    FROM counted
)
GROUP BY ticker, outage_no
HAVING max(failed_at) + INTERVAL 3 MINUTE <= (SELECT max(failed_at) FROM counted)
