-- Each bar's change from the symbol's previous bar, and a five-bar moving average.
-- uses: minute_bars
SELECT
    ticker, window_start,
    cents / 100 AS avg_price,
    (cents - lag(cents) OVER symbol) / 100 AS price_change,
    date_diff('minute', lag(window_start) OVER symbol, window_start) AS minutes_since,
    avg(cents) OVER (symbol ROWS 4 PRECEDING) / 100 AS moving_avg
FROM minute_bars
WINDOW symbol AS (PARTITION BY ticker ORDER BY window_start)
