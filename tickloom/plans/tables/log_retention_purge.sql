-- Store the quality log, enforce its 30-day retention and report what was removed.
-- uses: lines
SELECT
    CAST(log_time AS DATE) AS log_date,
    count(*) FILTER (is_kept) AS kept_count,
    count(*) FILTER (NOT is_kept) AS purged_count,
    min(log_time) FILTER (is_kept) AS oldest_kept
FROM (
    SELECT *, log_time >= max(log_time) OVER () - INTERVAL 720 HOUR AS is_kept
    FROM lines
)
GROUP BY ALL
