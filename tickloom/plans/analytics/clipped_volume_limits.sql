-- A volume limit per symbol found by repeatedly setting bursts aside, next to the hand-set limit.
-- uses: minute_bars
WITH RECURSIVE passes AS (
    SELECT
        ticker,
        count(*) AS bar_count,
        list(volume) AS remaining,
        0 AS pass_no
    FROM minute_bars
    GROUP BY ticker
    HAVING count(*) >= 30
    UNION ALL
    SELECT
        ticker, bar_count,
        list_filter(remaining, lambda volume: volume <= bound),
        pass_no + 1
    FROM (
        SELECT *, list_avg(remaining) + 3 * list_stddev_samp(remaining) AS bound
        FROM passes
    )
    WHERE list_max(remaining) > bound
)
SELECT
    ticker, bar_count,
    list_avg(remaining) + 3 * list_stddev_samp(remaining) AS clipped_limit,
    bar_count - len(remaining) AS clipped_bars,
    CAST(pass_no AS BIGINT) AS clip_rounds,
    coalesce(volume_threshold, 1000000) AS current_limit
FROM passes
LEFT JOIN volume_thresholds USING (ticker)
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY ticker)
