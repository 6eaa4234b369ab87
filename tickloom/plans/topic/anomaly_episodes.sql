-- Adjacent flagged minutes joined into episodes, with the price before and after each.
-- uses: gold_bars_batch
WITH flagged AS (
    SELECT
        *,
        window_start - to_minutes(row_number() OVER (PARTITION BY ticker ORDER BY window_start)) AS episode
    FROM gold_bars_batch
    WHERE is_anomaly AND ticker IS NOT NULL
),
episodes AS (
    SELECT
        ticker,
        min(window_start) AS episode_start,
        max(window_end) AS episode_end,
        count(*) AS bar_count,
        CAST(sum(total_volume) AS BIGINT) AS total_volume,
        first(window_start ORDER BY total_volume DESC, window_start) AS peak_start,
        max(total_volume) AS peak_volume
    FROM flagged
    GROUP BY ticker, episode
)
SELECT
    episodes.*,
    earlier.avg_price AS price_before,
    later.avg_price AS price_after
FROM episodes
LEFT JOIN gold_bars_batch AS earlier ON earlier.ticker = episodes.ticker AND earlier.window_end = episode_start
LEFT JOIN gold_bars_batch AS later ON later.ticker = episodes.ticker AND later.window_start = episode_end
