-- Stream bars with a restart every day. A late tick counts while its minute is open and is dropped after.
-- uses: gold_variants
SELECT
    window_start, window_end, ticker, avg_price, min_price, max_price, total_volume, is_anomaly, anomaly_reason,
    tick_count
FROM gold_variants
WHERE variant = 'daily restarts' AND is_closed
