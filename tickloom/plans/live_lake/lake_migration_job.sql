-- Move a streamed lake to another root and stream on there; count what each root holds by date and symbol.
-- uses: lake_rows
SELECT
    lake_root,
    layer,
    trade_date,
    ticker,
    count(*) AS row_count,
    CAST(sum(volume) AS BIGINT) AS total_volume
FROM lake_rows
JOIN (VALUES ('old'), ('new')) AS roots (lake_root) ON lake_root = 'new' OR written_on < DATE '2025-03-12'
WHERE variant IS NULL OR variant = 'one restart'
GROUP BY ALL
