-- Which symbols traded unusual volume, minute by minute: all bars of the stored messages.
-- uses: gold_variants
SELECT
    window_start, window_end, ticker, avg_price, min_price, max_price, total_volume, is_anomaly, anomaly_reason
FROM gold_variants
WHERE variant = 'all'
