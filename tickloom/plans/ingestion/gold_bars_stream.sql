-- Stream the topic into finished one-minute bars. The newest bars stay open and unwritten.
-- uses: gold_variants
SELECT
    window_start, window_end, ticker, avg_price, min_price, max_price, total_volume, is_anomaly, anomaly_reason
FROM gold_variants
WHERE variant = 'all' AND is_closed
