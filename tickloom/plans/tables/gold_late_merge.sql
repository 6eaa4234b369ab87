-- Correct gold with the messages that came later: replace the bars they touch and insert new ones.
-- uses: gold_variants
SELECT
    window_start, window_end, ticker, avg_price, min_price, max_price, total_volume, is_anomaly, anomaly_reason,
    CASE WHEN NOT has_later THEN 'kept' WHEN has_earlier THEN 'updated' ELSE 'inserted' END AS merge_action
FROM gold_variants
WHERE variant = 'all'
