-- Store the decoded dead letters for investigation, and sum them up by day, symbol and cause.
-- uses: letters
SELECT
    CAST(broker_time AS DATE) AS broker_date,
    ticker, error_type,
    count(*) AS letter_count,
    CAST(sum(retry_count) AS BIGINT) AS total_retries,
    count(*) FILTER (NOT has_last_tick) AS without_last_tick,
    max(epoch_us(failed_at) - epoch_us(last_time)) AS max_stale_micros
FROM letters
GROUP BY ALL
