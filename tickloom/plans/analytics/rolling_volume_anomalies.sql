-- Bars whose volume is unusual against the symbol's own recent bars, without a hand-set limit.
-- uses: minute_bars
WITH baselines AS (
    SELECT
        ticker, window_start,
        volume AS total_volume,
        count(*) OVER baseline AS baseline_bars,
        avg(volume) OVER baseline AS baseline_mean,
        stddev_samp(volume) OVER baseline AS baseline_stddev
    FROM minute_bars
    WINDOW baseline AS (PARTITION BY ticker ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_bars >= 10 AND min(volume) OVER baseline < max(volume) OVER baseline
)
SELECT *, (total_volume - baseline_mean) / baseline_stddev AS z_score
FROM baselines
WHERE z_score > 3
