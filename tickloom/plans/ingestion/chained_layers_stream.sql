-- Stream bronze into silver and silver into gold, so that bars hold validated ticks only.
-- uses: gold_variants
SELECT
    window_start, window_end, ticker, avg_price, min_price, max_price, total_volume, is_anomaly, anomaly_reason
FROM gold_variants
WHERE variant = 'valid' AND is_closed
