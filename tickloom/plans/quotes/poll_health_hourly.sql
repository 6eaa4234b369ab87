-- Each vendor's hourly successes, failures, retries and time lost to backoff.
-- uses: polls
SELECT
    feed,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS poll_count,
    count(*) FILTER (NOT failed) AS published_count,
    count(error_type) AS error_count,
    count(*) FILTER (failed AND error_type IS NULL) AS zero_price_count,
    count(*) FILTER (NOT failed AND attempts > 1) AS saved_by_retry,
    2 * count(*) FILTER (attempts >= 2) + 4 * count(*) FILTER (attempts >= 3) AS backoff_seconds,
    count(DISTINCT ticker) FILTER (failed) AS failed_tickers,
    count(*) FILTER (NOT failed) / count(*) AS availability
FROM polls
GROUP BY ALL
