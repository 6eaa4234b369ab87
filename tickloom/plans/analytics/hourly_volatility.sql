-- The hourly spread of each symbol's bar prices, with volatile hours flagged.
-- uses: minute_bars
SELECT
    ticker,
    date_trunc('hour', window_start) AS hour_start,
    count(*) AS bar_count,
    avg(cents) / 100 AS mean_price,
    (max(cents) - min(cents)) / 100 AS price_range,
    stddev_samp(cents) / 100 AS price_stddev,
    stddev_samp(cents) > 0.002 * avg(cents) AS is_volatile
FROM minute_bars
GROUP BY ALL
