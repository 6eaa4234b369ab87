-- Good ticks summed up by symbol and minute.
-- uses: good_ticks
SELECT
    ticker, window_start, trade_date,
    count(*) AS tick_count,
    CAST(sum(volume) AS BIGINT) AS volume,
    last(price ORDER BY event_time, tick_id) AS close_price,
    CAST(
        (
            CAST(sum(CAST(price AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) + 5000 * count(*)
        ) // (10000 * count(*)) AS BIGINT
    ) AS cents
FROM good_ticks
GROUP BY ALL
