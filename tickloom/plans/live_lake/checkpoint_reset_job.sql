-- Restart the job over its lake with fresh checkpoints, and count the rows that it kept and those it added.
-- uses: lake_rows
WITH kept AS (
    SELECT *
    FROM lake_rows
    WHERE (variant IS NULL OR variant = 'one restart') AND written_on < DATE '2025-03-12'
),
added AS (
    SELECT *
    FROM lake_rows AS later
    WHERE (variant IS NULL AND written_on >= DATE '2025-03-12')
        OR variant = 'all' AND NOT EXISTS (
            FROM kept WHERE window_start = later.window_start AND ticker IS NOT DISTINCT FROM later.ticker
        )
)
SELECT
    layer,
    trade_date,
    ticker,
    count(*) FILTER (is_kept) AS kept_rows,
    count(*) FILTER (NOT is_kept) AS added_rows,
    CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT *, true AS is_kept FROM kept UNION ALL SELECT *, false FROM added)
GROUP BY ALL
