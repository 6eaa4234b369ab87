-- The gold bars that include ticks which silver rejects, and what validation would change in them.
-- uses: gold_variants
SELECT
    raw.window_start, raw.ticker,
    raw.tick_count - coalesce(valid.tick_count, 0) AS rejected_ticks,
    raw.avg_price AS raw_avg_price,
    valid.avg_price AS valid_avg_price,
    raw.min_price AS raw_min_price,
    valid.min_price AS valid_min_price,
    raw.total_volume AS raw_volume,
    valid.total_volume AS valid_volume,
    raw.is_anomaly AS raw_anomaly,
    valid.is_anomaly AS valid_anomaly,
    coalesce(raw.is_anomaly, false) <> coalesce(valid.is_anomaly, false) AS flag_changed
FROM (SELECT * FROM gold_variants WHERE variant = 'all') AS raw
LEFT JOIN (SELECT * FROM gold_variants WHERE variant = 'valid') AS valid
    ON valid.window_start = raw.window_start AND valid.ticker IS NOT DISTINCT FROM raw.ticker
WHERE raw.tick_count > coalesce(valid.tick_count, 0)
