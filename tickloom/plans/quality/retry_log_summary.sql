-- Failed vendor calls from the pollers' log, as retries and give-ups by day and cause.
-- uses: lines
WITH calls AS (
    SELECT DISTINCT
        log_id, log_time,
        regexp_extract(
            message, '^\S+ \S+ - \S+ - (\S+): attempt ([123]) of 3 failed \(([A-Za-z]+)\)', [
                'ticker', 'attempt', 'cause'
            ]
        ) AS parts
    FROM lines
)
SELECT
    CAST(log_time AS DATE) AS log_date,
    parts.cause AS cause,
    count(*) AS failed_calls,
    count(*) FILTER (parts.attempt < '3') AS retried_calls,
    count(*) FILTER (parts.attempt = '3') AS given_up,
    count(DISTINCT parts.ticker) AS ticker_count
FROM calls
WHERE parts.cause <> ''
GROUP BY ALL
