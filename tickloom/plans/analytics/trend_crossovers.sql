-- The minutes in which a symbol's short moving average crosses its long one.
-- uses: minute_bars
WITH sums AS (
    SELECT
        ticker, window_start, exact_close,
        sum(exact_close) OVER (symbol ROWS 4 PRECEDING) AS short_sum,
        sum(exact_close) OVER (symbol ROWS 19 PRECEDING) AS long_sum
    FROM (
        SELECT *, CAST(close_price AS DECIMAL(18, 6)) AS exact_close
        FROM minute_bars
    )
    WINDOW symbol AS (PARTITION BY ticker ORDER BY window_start)
    QUALIFY row_number() OVER symbol >= 20
)
SELECT
    ticker, window_start,
    CASE WHEN 4 * short_sum > long_sum THEN 'up' ELSE 'down' END AS direction,
    CAST(exact_close AS DOUBLE) AS close_price,
    CAST(short_sum AS DOUBLE) / 5 AS short_avg,
    CAST(long_sum AS DOUBLE) / 20 AS long_avg
FROM sums
WHERE 4 * short_sum <> long_sum
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY window_start)
