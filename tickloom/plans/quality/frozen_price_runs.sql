-- Stretches in which a vendor kept sending the same price for a symbol.
-- uses: good_ticks
WITH marked AS (
    SELECT
        *,
        price <> lag(price) OVER vendor
            OR event_time > lag(event_time) OVER vendor + INTERVAL 5 MINUTE AS breaks
    FROM (SELECT DISTINCT * FROM good_ticks)
    WINDOW vendor AS (PARTITION BY ticker, feed ORDER BY event_time, tick_id)
)
SELECT
    first(tick_id ORDER BY event_time, tick_id) AS first_tick_id,
    ticker, feed, price,
    min(event_time) AS run_start,
    max(event_time) AS run_end,
    count(*) AS tick_count
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ticker, feed ORDER BY event_time, tick_id) AS run_no
    FROM marked
)
GROUP BY ticker, feed, price, run_no
HAVING count(*) >= 5 AND max(event_time) >= min(event_time) + INTERVAL 60 SECOND
