-- Stored ticks with a symbol, a time and a plausible price.
-- uses: history
SELECT
    * REPLACE (greatest(coalesce(volume, 0), 0) AS volume),
    date_trunc('minute', event_time) AS window_start,
    CAST(event_time AS DATE) AS trade_date
FROM history
WHERE ticker IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND price < 1e12 AND NOT isnan(price)
