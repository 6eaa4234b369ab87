-- Each vendor's ticks per day, scored on the price rule and on the faults that it lets through.
-- uses: history
SELECT
    feed,
    CAST(received_at AS DATE) AS received_date,
    count(*) AS row_count,
    count(*) - count(DISTINCT tick_id) AS repeated_rows,
    count(*) FILTER (wrong_price) AS bad_price,
    count(*) FILTER (ticker IS NULL OR NOT regexp_full_match(ticker, '[A-Z.]+')) AS bad_ticker,
    count(*) FILTER (event_time IS NULL) AS missing_time,
    count(*) FILTER (event_time > received_at + INTERVAL 1 SECOND) AS future_time,
    count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume,
    count(*) FILTER (wrong_range) AS bad_range,
    count(*) FILTER (
        NOT wrong_price AND NOT wrong_range AND price NOT BETWEEN day_low AND day_high
    ) AS outside_range
FROM (
    SELECT
        *,
        price IS NULL OR NOT isfinite(price) OR price <= 0 AS wrong_price,
        day_low IS NULL
            OR day_high IS NULL
            OR isnan(day_low)
            OR isnan(day_high)
            OR day_low > day_high AS wrong_range
    FROM history
)
GROUP BY ALL
