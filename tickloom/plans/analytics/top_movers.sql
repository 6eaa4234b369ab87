-- Each day's five strongest, five weakest and five most traded symbols.
-- uses: good_ticks
WITH days AS (
    SELECT
        trade_date, ticker,
        last(price ORDER BY event_time, tick_id) / first(price ORDER BY event_time, tick_id) AS price_ratio,
        CAST(sum(volume) AS BIGINT) AS total_volume
    FROM good_ticks
    GROUP BY ALL
    HAVING count(DISTINCT window_start) >= 2
),
boards AS (
    SELECT
        *,
        'gainers' AS board,
        row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio DESC, ticker) AS place
    FROM days
    UNION ALL
    SELECT
        *,
        'losers',
        row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio, ticker)
    FROM days
    UNION ALL
    SELECT
        *,
        'most_traded',
        row_number() OVER (PARTITION BY trade_date ORDER BY total_volume DESC, ticker)
    FROM days
)
SELECT trade_date, board, CAST(place AS INTEGER) AS place, ticker, price_ratio, total_volume
FROM boards
WHERE place <= 5
